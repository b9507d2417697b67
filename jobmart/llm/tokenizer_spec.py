"""Helpers for inspecting tokenizer definitions in the JSON format of the tokenizers library."""

import re
from collections.abc import Callable

from jobmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Pre-tokenizer pattern for word-level BPE: contractions, letters, a single digit, or other characters.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Latin-1 letters, then optional ASCII punctuation (no apostrophes). Matches are already NFC, with one pre-token per group.
_LATIN_WORD_PATTERN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@]*)")
_WORD_SPLIT_SPEC = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def get_pipeline_steps(spec: dict, component: str) -> list[dict]:
    """Return the steps of the ``normalizer`` or ``pre_tokenizer`` component, in order."""
    step = spec.get(component)
    if not step:
        return []
    return (
        step.get("normalizers", step.get("pretokenizers"))
        if step["type"] == "Sequence"
        else [step]
    )


def encodes_word_by_word(spec: dict) -> bool:
    """Check whether encoding each whitespace-separated word independently gives the same ids as encoding the full text."""
    first_step, *remaining_steps = get_pipeline_steps(spec, "pre_tokenizer") or [{}]
    return (
        (
            first_step == _WORD_SPLIT_SPEC
            or first_step.get("type") in ("Whitespace", "WhitespaceSplit")
        )
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in remaining_steps
        )
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_pipeline_steps(spec, "normalizer")
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in spec["added_tokens"]
        )
        and not spec["model"].get("dropout")
    )


def byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping of a byte-level vocabulary. Printable bytes map to themselves."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


def build_latin_word_matcher(spec: dict) -> Callable[[str], re.Match | None]:
    """Build a matcher for words whose pre-tokens are just group 1, lowercased, and group 2, if non-empty.

    Matching words can skip the normalizer and pre-tokenizer. For most tokenizers, the matcher never matches.
    """
    pre_tokenizers = get_pipeline_steps(spec, "pre_tokenizer")
    supports_fast_path = (
        encodes_word_by_word(spec)
        and [step["type"] for step in get_pipeline_steps(spec, "normalizer")]
        == ["NFC", "Replace", "Lowercase"]
        and len(pre_tokenizers) == 2
        and pre_tokenizers[0] == _WORD_SPLIT_SPEC
        and not pre_tokenizers[1]["use_regex"]
        and all(
            "|" in token["content"] and not token["normalized"]
            for token in spec["added_tokens"]
        )
    )
    return _LATIN_WORD_PATTERN.fullmatch if supports_fast_path else lambda word: None
