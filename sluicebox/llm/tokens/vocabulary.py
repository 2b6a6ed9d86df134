"""A byte-level BPE vocabulary loaded from a Hugging Face ``tokenizers`` JSON file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Each byte is stored as the symbol chr(byte). Adding this offset marks it as end-of-word.
WORD_END = 256
BASE_RANK = -1

# The two supported normalizer and pre-tokenizer configurations, in tokenizer JSON format.
KEEP_WHITESPACE_SPEC = {
    "normalizer": None,
    "pre_tokenizer": {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    },
}
DROP_WHITESPACE_SPEC = {
    "normalizer": {
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ]
    },
    "pre_tokenizer": {
        "pretokenizers": [
            {
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]
    },
}


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens with their merge pairs and ranks, indexed by token ID.

    If ``marks_word_ends`` is set, text is lowercased, whitespace is dropped, and the last byte
    of each word uses a separate end-of-word symbol.
    """

    spellings: list[str]
    halves: list[tuple[int, int] | None]
    ranks: list[int]
    specials: dict[str, int]
    marks_word_ends: bool

    def token_bytes(self) -> list[bytes]:
        """Return the decoded bytes for each token ID, with end-of-word markers as spaces."""
        word_ends = {WORD_END + byte: chr(byte) + " " for byte in range(256)}
        return [
            symbols.translate(word_ends).encode("latin-1") for symbols in self.spellings
        ]


def load_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Load a tokenizer file, resolving relative paths against ``directory`` or ``$TOKENIZER_DIR``.

    The file is only needed on the machine that submits the job. Raises ``ValueError`` for
    unsupported options that would change the token IDs.
    """
    path = Path(directory or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), filename)
    spec = json.loads(path.read_text(encoding="utf-8"))
    _validate_tokenizer_spec(spec, path)
    vocab = spec["model"]["vocab"]
    suffix = spec["model"].get("end_of_word_suffix")
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    vocab_size = max([*vocab.values(), *special_tokens.values()]) + 1

    token_symbols = [""] * vocab_size
    byte_decoder = _build_byte_decoder()
    for text, token_id in vocab.items():
        ends_word = bool(suffix) and text.endswith(suffix)
        symbols = (text.removesuffix(suffix) if ends_word else text).translate(
            byte_decoder
        )
        token_symbols[token_id] = with_word_end(symbols) if ends_word else symbols
    for text, token_id in special_tokens.items():
        token_symbols[token_id] = text.encode().decode("latin-1")

    merge_pairs = [None] * vocab_size
    ranks = [BASE_RANK] * vocab_size
    for rank, merge in enumerate(spec["model"]["merges"]):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        token_id, pair = vocab[left + right], (vocab[left], vocab[right])
        if merge_pairs[token_id] or any(
            len(token_symbols[i]) > 1 and not merge_pairs[i] for i in pair
        ):
            raise ValueError(
                f"{path}: each token must have one merge, after those of its halves"
            )
        merge_pairs[token_id], ranks[token_id] = pair, rank
    return Vocabulary(token_symbols, merge_pairs, ranks, special_tokens, bool(suffix))


def with_word_end(symbols: str) -> str:
    """Return ``symbols`` with the last symbol marked as end-of-word."""
    return symbols[:-1] + chr(ord(symbols[-1]) + WORD_END)


def _build_byte_decoder() -> dict[int, int]:
    """Map code points from U+0100 onward to the space and non-printable bytes they encode."""
    escaped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {0x100 + index: byte for index, byte in enumerate(escaped_bytes)}


def _validate_tokenizer_spec(spec: dict, path: Path) -> None:
    model = spec["model"]
    options = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in spec["added_tokens"]:
        options += [
            token.get(key) for key in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    expected_spec = (
        DROP_WHITESPACE_SPEC
        if model.get("end_of_word_suffix")
        else KEEP_WHITESPACE_SPEC
    )
    if model["type"] != "BPE" or any(options) or not _matches_spec(spec, expected_spec):
        raise ValueError(f"{path} is not a supported kind of byte-level BPE tokenizer")


def _matches_spec(actual: object, wanted: object) -> bool:
    """Recursively check that ``actual`` matches ``wanted``, ignoring extra dictionary keys."""
    if isinstance(wanted, dict) and isinstance(actual, dict):
        return all(
            _matches_spec(actual.get(key), value) for key, value in wanted.items()
        )
    if isinstance(wanted, list) and isinstance(actual, list):
        return len(actual) == len(wanted) and all(map(_matches_spec, actual, wanted))
    return actual == wanted
