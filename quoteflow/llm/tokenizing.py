"""Convert texts to token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from pathlib import Path
from string import ascii_letters

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quoteflow.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    limit_arrow_batch_size,
    lengths_to_offsets,
    sliced,
)
from quoteflow.llm.expressions import text_or_empty

CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_CHARS = 40

# A simple word is Latin-1 letters with optional trailing punctuation. Lowercasing is the only normalisation it needs.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PUNCTUATION = ".,;:!?"
# Per-word tokenization is enabled only if it matches full-text tokenization on this text.
_PROBE_TEXT = " The  QUICK fox's café,\tÉTÉ naïve straße...\n\nIt's 12.5% (sure)?! é 中文 x_y\r\nend. "


def tokenize(
    docs: DataFrame, tokenizer_file: str, end_id: int
) -> tuple[DataFrame, str]:
    """Return a DataFrame of ``doc_id`` and packed token ``ids``, along with the array type code of the ids.

    The only special token added is ``end_id``, appended to each text; a null text produces only that token. The
    tokenizer file is read on the driver and broadcast to the executors.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    type_code = "H" if max_token_id < 1 << 16 else "I"
    limit_arrow_batch_size(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return (
        texts.mapInArrow(
            partial(_encode, shared, type_code, end_id), "doc_id long, ids binary"
        ),
        type_code,
    )


class Encoder(dict):
    """Encodes texts as packed token ids, caching ids per word if the tokenizer ignores whitespace and case."""

    def __init__(self, definition: str, type_code: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._type_code = type_code
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._splitter = (
            self._tokenizer.model,
            self._tokenizer.pre_tokenizer,
        )
        probe = pa.array([_PROBE_TEXT, _LETTERS])
        self.goes_by_word = self._splitter is not None and self._by_word(
            probe
        ) == self._by_text(probe)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text. ``texts`` must not contain nulls."""
        return self._by_word(texts) if self.goes_by_word else self._by_text(texts)

    def whole(self, text: str) -> bytes:
        """Encode a text directly with the tokenizer, bypassing the word cache."""
        return self.packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def packed(self, ids: Iterable[int]) -> bytes:
        """Pack token ids into bytes using the encoder's array type code."""
        return array(self._type_code, ids).tobytes()

    def _by_text(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self.whole, texts.to_pylist()), pa.binary())

    def _by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        unique_words = dict_encoded.dictionary
        letters = pc.ascii_rtrim(unique_words, _PUNCTUATION)
        punctuation = pc.utf8_ltrim(unique_words, _LETTERS)
        is_simple_word = pc.equal(pc.ascii_rtrim(punctuation, _PUNCTUATION), "")
        word_ids = self._recalled(
            pc.if_else(is_simple_word, pc.utf8_lower(letters), unique_words)
        )
        punctuation_ids = self._recalled(pc.if_else(is_simple_word, punctuation, ""))
        ids, word_offsets = to_byte_buffer(
            pc.binary_join_element_wise(word_ids, punctuation_ids, b"").take(
                dict_encoded.indices
            )
        )
        return to_binary_array(
            ids, word_offsets[lengths_to_offsets(word_lists.value_lengths().to_numpy())]
        )

    def _recalled(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        return pa.array(list(map(self.__getitem__, unique_words)), pa.binary()).take(
            dict_encoded.indices
        )

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table from each letter to the pre-tokenized form that the tokenizer's model expects."""
        return {
            ord(letter): "".join(dict(self._splitter.pre_tokenize_str(letter)))
            for letter in _LETTERS
        }

    def __missing__(self, word: str) -> bytes:
        if word.strip(_LETTERS):
            ids = self.whole(word)
        else:
            pre_tokenized = word if word.isascii() else word.translate(self._spelling)
            ids = self.packed(
                [token.id for token in self._model.tokenize(pre_tokenized)]
            )
        if len(self) >= CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(CACHED_WORDS // 4):
                self.popitem()
        if len(word) <= MAX_CACHED_WORD_CHARS:
            self[word] = ids
        return ids


def _encode(
    shared: Broadcast, type_code: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse a broadcast value across a job's tasks, so storing the encoder in it preserves the word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["definition"], type_code)
    encoder = shared.value["encoder"]
    end_token_bytes = encoder.packed([end_id])
    for batch in sliced(batches):
        ids = pc.binary_join_element_wise(
            encoder.encode(batch["text"]), end_token_bytes, b""
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
