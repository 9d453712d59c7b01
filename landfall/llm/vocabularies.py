"""Resolve paths to the vocabulary files of public tokenizers."""

import os
from pathlib import Path

PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_BPE = "word_bpe_49k.json"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of the file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The file is only read on the driver.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {name}, or pass its path"
        )
    return str(Path(folder, name))
