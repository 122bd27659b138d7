"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Every operator follows these rules:

- Null text is treated as an empty string, and each text is always processed in full.
- An operator reads only the columns it names, so other columns cannot collide with its own.
- Empty input produces an empty result with the usual schema.

Each operator documents how it handles null and duplicate ids.
"""

from chartloom.runtime import register_module_by_value

register_module_by_value(__name__)
