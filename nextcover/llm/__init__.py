"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Unless an operator documents otherwise:

- documents are rows with an integer id and a text, and null text is treated as empty;
- "earlier" means a smaller id, and null ids sort last;
- rows with the same id and text are treated as one document, and each gets that document's result;
- other columns pass through unchanged, except that an output column overwrites an input column of the same name;
- texts are never truncated, and empty input produces empty output.
"""
