"""Load and validate vocabulary files in the JSON format of the ``tokenizers`` library."""

import json
import os
from pathlib import Path


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def read_tokenizer_definition(path: str) -> dict:
    """Read a BPE tokenizer definition with truncation and padding disabled. Only the submitting machine needs the file.

    The operators split texts before whitespace, so a tokenizer is rejected if that would change its token ids.
    """
    definition = json.loads(Path(path).read_text(encoding="utf-8")) | {
        "truncation": None,
        "padding": None,
    }
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    checks = {
        "is no deterministic BPE model": model["type"] != "BPE" or model.get("dropout"),
        "does not end words at white space": not any(map(_splits_on_whitespace, steps)),
        "puts a space in front of each text": any(
            step.get("add_prefix_space") for step in steps
        ),
        "has added tokens that hold or strip white space": any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"].split() != [token["content"]]
            for token in definition["added_tokens"]
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"{path} is not supported: it {', and '.join(errors)}.")
    return definition


def _splits_on_whitespace(step: dict) -> bool:
    if step.get("type") == "Split":
        # The step must keep only the matches, and its pattern may refer to whitespace only to exclude it.
        pattern = step["pattern"].get("Regex", " ").replace(r"[^\s", "")
        keeps_only_matches = step["invert"] and step["behavior"] == "Removed"
        return keeps_only_matches and not any(
            fragment in pattern for fragment in (" ", ".", "[^", r"\s", r"\n", r"\W")
        )
    return step.get("type") in ("Whitespace", "WhitespaceSplit") or bool(
        step.get("use_regex")
    )


def build_char_to_byte_map() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = [byte for byte in range(256) if chr(byte).isprintable() and byte != 32]
    non_printable = sorted(set(range(256)).difference(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }
