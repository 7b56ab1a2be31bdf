"""Tokenize documents into chunks of token ids using a `tokenizers` vocabulary file."""

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from askledger.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from askledger.llm.frames import (
    wrap_passthrough,
    text_bytes,
    unwrap_passthrough,
    passthrough_schema,
)
from askledger.llm.shards import broadcast
from askledger.llm.texts import Texts, Words, iter_blocks

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 24 << 20

_BLOCK_BYTES = 2 << 20
_WORDS_PER_CALL = 5000

_LETTER, _MARK = 1, 2
_CHAR_CLASSES = bytes(
    _LETTER * (chr(code) in ascii_letters) + _MARK * (chr(code) in punctuation)
    for code in range(256)
)


def token_pieces(
    documents: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into chunks of `max_length` tokens.

    Only documents over `max_length` are split, and only the last chunk can be shorter. A null or
    empty text produces the single token `end_id`. Rows are processed independently of their ids.

    Returns one row per chunk, with `text` replaced by `piece`, `start`, `length` and `ids`
    (little-endian uint32). Other columns pass through unless an output column has the same name.
    `tokenizer_file` is read once, on the driver.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    encoder = broadcast(
        documents.sparkSession, CachingEncoder(Tokenizer.from_file(tokenizer_file))
    )
    wrapped = wrap_passthrough(documents, "text", text=text_bytes())
    schema = passthrough_schema(
        wrapped, "piece int, start bigint, length bigint, ids binary"
    )
    chunks = wrapped.mapInArrow(
        partial(_tokenize_and_split, encoder, max_length, end_id), schema
    )
    return unwrap_passthrough(chunks, "piece", "start", "length", "ids")


class CachingEncoder:
    """A tokenizer that caches ids per word, if tokens neither contain nor depend on whitespace.

    Nearly all words in a corpus repeat, and a cache lookup is far cheaper than rerunning subword
    merges. Each Python worker reuses its cache across tasks. If the tokenizer is also
    case-insensitive and splits at punctuation, `Word,` reuses the cache entry for `word`.
    Both properties are detected by probing the tokenizer with sample input.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode().lower() for token in added_tokens]
        self._letters = self._plain_letters()
        self._known = self._spell(pa.array([], pa.binary()))
        whitespace_probe = "It's  a\ttest,\n\nof the\r\n12 \x0bwhite\x0cspace. "
        self.by_word = self._adds_up(
            whitespace_probe, whitespace_probe.split()
        ) and all(token.split() == [token] for token in self._added)
        self._by_bare_word = all(
            self._adds_up(
                f"{ascii_letters}{punct}S", [ascii_letters.lower(), f"{punct}s"]
            )
            for punct in punctuation
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them."""
        if not self.by_word:
            encoded = [np.array(self._ids(text), ID_TYPE) for text in texts.decoded()]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        words, offsets = self._words(texts)
        dict_array = words.to_arrow().dictionary_encode()
        ids = Texts.of(self._word_ids(dict_array.dictionary).take(dict_array.indices))
        return np.frombuffer(ids.data, ID_TYPE), ids.bounds[offsets] // ID_TYPE.itemsize

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _adds_up(self, text: str, parts: list[str]) -> bool:
        return self._ids(text) == [token for part in parts for token in self._ids(part)]

    def _words(self, texts: Texts) -> tuple[Texts, np.ndarray]:
        """Return independently encodable segments and each text's offsets into them."""
        lowered = texts.lower_ascii()
        # Special tokens are matched verbatim, including punctuation and case.
        normalize = self._by_bare_word and not any(
            token in lowered.data for token in self._added
        )
        words = Words(lowered if normalize else texts)
        segments = words.as_texts()
        if not normalize:
            return segments, words.bounds
        char_classes = np.frombuffer(segments.data.translate(_CHAR_CLASSES), np.uint8)
        is_boundary = np.zeros(len(char_classes) + 1, bool)
        is_boundary[1:-1] = (char_classes[:-1] == _LETTER) & (char_classes[1:] == _MARK)
        is_boundary[segments.bounds] = True
        bounds = np.flatnonzero(is_boundary)
        return Texts(segments.data, bounds), np.searchsorted(
            bounds, segments.bounds[words.bounds]
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, encoding cache misses. Words must be distinct."""
        word_idx = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(misses))
        batches = (
            misses[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        cache = self._known = pa.concat_batches(
            [self._known, *map(self._spell, batches)]
        )
        if cache.nbytes > CACHE_BYTES:
            # Evict all but the requested words and the oldest half, as common words appear early.
            self._known = cache.take(np.union1d(cache_idx, np.arange(len(cache) // 2)))
        return cache["ids"].take(cache_idx)

    def _spell(self, words: pa.Array) -> pa.RecordBatch:
        """Encode words into cache entries.

        Words of plain lowercase letters go directly to the model, at a quarter of the cost.
        """
        tokenize = self._tokenizer.model.tokenize
        fast_path_chars = set(map(chr, self._letters))
        encoded = [
            (
                [token.id for token in tokenize(word.translate(self._letters))]
                if fast_path_chars.issuperset(word)
                else self._ids(word)
            )
            for word in Texts.of(words).decoded()
        ]
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE).tobytes()
        offsets = lengths_to_offsets(list(map(len, encoded))) * ID_TYPE.itemsize
        return pa.record_batch({"word": words, "ids": Texts(ids, offsets).to_arrow()})

    def _plain_letters(self) -> dict[int, str]:
        """Map lowercase Latin letters that do not split a word to their pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        if None in (normalizer, splitter) or any(
            t.decode().isalpha() for t in self._added
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            return [
                piece
                for piece, _ in splitter.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        letters = [chr(code) for code in range(0x180) if chr(code).islower()]
        mappings = [(letter, "".join(pre_tokenize(letter))) for letter in letters]
        return {
            ord(src): dst
            for src, dst in mappings
            if pre_tokenize(f"a{src}a") == [f"a{dst}a"]
        }


def _tokenize_and_split(
    encoder: Broadcast, max_length: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer threads by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for block in iter_blocks(batches, _BLOCK_BYTES):
        ids, offsets = encoder.value.encode(Texts.of(block["text"]))
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // max_length)
        text_idx = parent_indices(chunk_counts)
        chunk_idx = concat_ranges(0, chunk_counts)
        length = np.minimum(token_counts[text_idx] - chunk_idx * max_length, max_length)
        yield pa.record_batch(
            {
                "carried": block["carried"].take(text_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_idx * max_length,
                "length": length,
                "ids": Texts(
                    ids.tobytes(), lengths_to_offsets(length * ID_TYPE.itemsize)
                ).to_arrow(),
            }
        )
