"""Split texts at boundaries a tokenizer never merges across, so a text's token count is the sum over its pre-tokens."""

import os
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import sentencepiece
import tokenizers

from coppice.llm.words import Spans, Texts, is_between

_PROBE_TEXT = "  It's 12 o'clock ,  naïve\n\n  café \t(a)  ▁ <s> 中文 end. ".encode()


@dataclass(frozen=True)
class TokenizerFile:
    """A sentencepiece ``.model`` file or a tokenizers ``.json`` file. Its content is sent to the executors."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Read a local file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in (".model", ".json"):
            raise ValueError(f"{path} is neither a .model nor a .json tokenizer.")
        return cls(path.suffix, path.read_bytes())


class Encoder:
    """A tokenizer without special tokens, truncation or padding. Rejects tokenizers that merge words across spaces."""

    def __init__(self, suffix: str, content: bytes):
        if suffix == ".model":
            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
            merges_words = any(
                re.search("[^▁]▁", piece)
                for piece in model.id_to_piece(list(range(len(model))))
            )
        else:
            model = tokenizers.Tokenizer.from_buffer(content)
            model.no_truncation()
            model.no_padding()
            self._encode = lambda texts: (
                model.encode(text, add_special_tokens=False) for text in texts
            )
            merges_words = (
                model.pre_tokenizer is None
                or len(model.pre_tokenizer.pre_tokenize_str("a b")) < 2
            )
        # If the tokenizer adds a prefix space to every text, pre-tokens must exclude the space they were split on.
        probe = Texts.of([_PROBE_TEXT])
        valid_skips = [
            skip_bytes
            for skip_bytes in (0, 1)
            if self._adds_up(probe, _split_pretokens(probe, skip_bytes))
        ]
        if merges_words or not valid_skips:
            raise ValueError("This tokenizer's counts do not add up over pre-tokens.")
        self._skip = valid_skips[0]

    def pretokens(self, texts: Texts) -> Spans:
        """Return the pre-token spans to encode. An empty text has one empty span."""
        return _split_pretokens(texts, self._skip)

    def lengths(self, parts: Sequence[bytes]) -> list[int]:
        """Return the token count of each part. Malformed UTF-8 is decoded as replacement characters."""
        return (
            list(
                map(
                    len, self._encode([part.decode(errors="replace") for part in parts])
                )
            )
            if parts
            else []
        )

    def _adds_up(self, probe: Texts, spans: Spans) -> bool:
        total_length, *lengths = self.lengths(
            [_PROBE_TEXT, *probe.pieces(spans.starts, spans.ends)]
        )
        return total_length == sum(lengths)


def _split_pretokens(texts: Texts, skip_bytes: int) -> Spans:
    """Split before each space that is known to follow a visible character and is not the last byte of its text."""
    data = texts.data
    is_candidate = data == ord(" ")
    is_candidate[texts.ends - 1] = False
    spaces = np.flatnonzero(is_candidate)
    # All non-ASCII whitespace and sentencepiece's space marker start with byte C2, E1, E2 or E3.
    last = data[spaces - 1]
    second_last = data[spaces - 2]
    third_last = data[spaces - 3]
    may_be_space = (second_last == 0xC2) | (third_last - np.uint8(0xE1) <= 2)
    split_points = spaces[is_between(last, "!", "~") | (last >= 0x80) & ~may_be_space]
    starts = np.insert(
        split_points + skip_bytes,
        np.searchsorted(split_points, texts.starts),
        texts.starts,
    )
    return texts.spans(
        starts,
        np.insert(split_points, np.searchsorted(split_points, texts.ends), texts.ends),
    )
