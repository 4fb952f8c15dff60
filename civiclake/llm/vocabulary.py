"""Where vocabulary files lie."""

from __future__ import annotations

import os


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in folder, by default the one that the
    environment variable TOKENIZER_DIR names.  Only Spark's driver reads the
    file; tasks get its content."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("give the folder of the vocabulary files or set TOKENIZER_DIR")
    return os.path.join(folder, name)
