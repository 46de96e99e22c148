"""Public tokenizer files, read into the forms that the corpus operators use."""

from __future__ import annotations

import json
import os
from functools import lru_cache

#: How a byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def vocabulary_path(path: str | None, default: str) -> str:
    """``path``, or the file ``default`` in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default)


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for the characters from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def byte_level_encoding(path: str, parse_special: bool):
    """The byte-level vocabulary of a tokenizer JSON file as a fast encoder, and the bytes of each token id.

    With ``parse_special``, strings of special tokens in a text become those tokens
    when encoded with ``allowed_special="all"``; otherwise they are ordinary text.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    ids, to_byte = described["model"]["vocab"], byte_characters()
    merged = [ids["".join(pair) if isinstance(pair, list) else pair.replace(" ", "")] for pair in described["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: token ids don't follow the order of merges")
    special = {t["content"]: t["id"] for t in described["added_tokens"] if t["special"]}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in ids.items() if token not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                 special_tokens=special if parse_special else {})
    held = {i: token for token, i in ranks.items()} | {i: text.encode() for text, i in special.items()}
    return encoding, [held.get(i, b"") for i in range(max(held) + 1)]


@lru_cache(maxsize=4)
def piece_model(path: str):
    """A SentencePiece model, and the bytes that each of its pieces stands for."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)]
