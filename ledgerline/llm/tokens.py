"""Token ids of texts by a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(2)
def encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """Encoder for the content of a ``tokenizers`` JSON file, without added
    special tokens. A byte-level BPE whose ids follow its merges is run by
    tiktoken, which gives the same ids several times faster; others, and texts
    it refuses, by tokenizers itself."""
    from tokenizers import Tokenizer

    spec = json.loads(vocabulary)
    slow = Tokenizer.from_str(vocabulary)

    def plain(text: str) -> list[int]:
        return slow.encode(text, add_special_tokens=False).ids

    model, letters = spec["model"], _letters()
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ids = {k: v for k, v in model["vocab"].items() if k not in special}
    merges = [m if isinstance(m, list) else m.split(" ") for m in model.get("merges", [])]
    if (model["type"] != "BPE" or spec.get("normalizer") or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel"
            or spec["pre_tokenizer"].get("add_prefix_space") or not set("".join(ids)) <= set(letters)
            or any(ids.get(a + b) != 256 + i for i, (a, b) in enumerate(merges))):
        return plain
    import tiktoken

    ranks = {bytes(letters[c] for c in k): v for k, v in ids.items()}
    fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except Exception:  # the matcher gives up on some very long runs of white space
            return plain(text)
    return encode
