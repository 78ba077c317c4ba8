"""Log-probabilities of texts under a language model learned from the collection.

The model is a trie of words, the words that follow them, and the words that
follow these pairs.  Its shards are files in the shared folder, which scoring
tasks map into memory: words hold rising pointers to their pairs and pairs to
their triples, all three are rising numbers in Elias-Fano code, and smoothed
probabilities take 16 bits.  A word is only looked up among those that follow
the one or two words before it.

Probabilities are smoothed by Witten and Bell's rule: a word with T different
followers gives the share T / (T + its count) to the single-word probabilities,
and a pair gives its share to the probabilities after its second word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.eliasfano import EliasFano
from corpusmill.llm.workspace import Workspace, map_bytes, write_bytes

#: The token after every text's last word, which also stands before its first.
END = b""
#: Different words and running tokens for each shard of the trie, on average at most.
SHARD_WORDS, SHARD_TOKENS = 200_000, 4_000_000
#: Texts that a task works on at a time.
TEXTS = 2000
#: What a single-word count gets on top.
EXTRA = 0.1
#: Steps of a stored probability's base-2 logarithm.
STEPS = 2048


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all tokens of all texts, each text closed by END, and the number of tokens of each text."""
    parts, sizes = [], []
    for text in texts:
        words = (text.as_py() or b"").lower().split()
        words.append(END)
        parts.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
        sizes.append(len(words))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64), np.array(sizes, np.int64)


class Shard:
    """One part of the trie: the words whose hashes fall into its range."""

    LEVELS = ("pointers", "followers", "pair-pointers", "thirds")
    FIELDS = ("lows", "highs", "ranks")

    def __init__(self, uri: str, trained: bool = True):
        load = lambda name, kind: map_bytes(f"{uri}/{name}").view(kind)
        self.words, self.counts = load("words", "<u8"), load("counts", "<i8")
        if trained:
            self.chances, self.shares, self.third_chances = (load(x, "<u2") for x in ("chances", "shares", "third-chances"))
            self.pointers, self.followers, self.pair_pointers, self.thirds = (EliasFano(*load(f"{x}-size", "<i8").tolist(), *(
                load(f"{x}-{f}", "<i8" if f == "ranks" else np.uint8) for f in self.FIELDS)) for x in self.LEVELS)

    @classmethod
    def store(cls, uri: str, name: str, code: EliasFano) -> None:
        write_bytes(f"{uri}/{name}-size", np.array([code.count, code.low], "<i8").tobytes())
        for field in cls.FIELDS:
            write_bytes(f"{uri}/{name}-{field}", getattr(code, field).tobytes())


class Trie:
    """All shards, opened when first needed.  ``first`` holds the number of each shard's first word, and their total."""

    def __init__(self, root: str, first: list[int], tokens: int, trained: bool = True):
        self.root, self.first, self.tokens, self.trained, self.open = root, np.array(first), tokens, trained, {}

    def shard(self, k: int) -> Shard:
        if k not in self.open:
            self.open[k] = Shard(f"{self.root}/{k}", self.trained)
        return self.open[k]

    def number(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's word number, -1 if unknown, and its count."""
        different, back = np.unique(hashes, return_inverse=True)
        numbers, counts = np.full(len(different), -1), np.zeros(len(different), np.int64)
        cuts = np.searchsorted(shard_of(different, len(self.first) - 1), np.arange(len(self.first)))
        for k in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(self.first) > 0)).tolist():
            part, held = slice(cuts[k], cuts[k + 1]), self.shard(k)
            place = np.minimum(np.searchsorted(held.words, different[part]), len(held.words) - 1)
            known = held.words[place] == different[part]
            numbers[part], counts[part] = np.where(known, place + self.first[k], -1), np.where(known, held.counts[place], 0)
        return numbers[back], counts[back]

    def single(self, counts: np.ndarray) -> np.ndarray:
        """Smoothed probability of words by their counts."""
        return (counts + EXTRA) / (self.tokens + EXTRA * (self.first[-1] + 1))

    def parts(self, words: np.ndarray) -> Iterator[tuple[Shard, int, slice]]:
        """The shards that hold rising word numbers, with their first word and the part of ``words`` in each."""
        cuts = np.searchsorted(words, self.first)
        for k in np.flatnonzero(np.diff(cuts)).tolist():
            yield self.shard(k), self.first[k], slice(cuts[k], cuts[k + 1])

    def chances(self, sizes: np.ndarray, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Each token's probability after the two before it; a text's first token has only the text's start before it."""
        many, starts = self.first[-1], np.cumsum(sizes) - sizes
        # Equal pairs are looked up once, in the order in which the trie holds them.
        left = _pairs(sizes, words)
        _, first, pair = np.unique(left * (many + 1) + words, return_index=True, return_inverse=True)
        left, right, before, chance = left[first], words[first], _pairs(sizes, counts)[first], self.single(counts)[first]
        places = np.full(len(left), -1)
        for held, word, part in self.parts(left):
            start, stop = _ranges(held.pointers, left[part] - word)
            chance[part] *= (stop - start) / (stop - start + before[part])
            near = np.flatnonzero(right[part] >= 0)
            place = held.followers.find((left[part][near] - word) * many + right[part][near], start[near], stop[near])
            near, place = part.start + near[place >= 0], place[place >= 0]
            chance[near] += np.exp2(held.chances[place] / -STEPS)
            places[near] = place

        result, inner = chance[pair], np.delete(np.arange(len(words)), starts)
        _, first, triple = np.unique(pair[inner - 1] * (many + 1) + words[inner], return_index=True, return_inverse=True)
        first = inner[first]
        right, chance, left, places = words[first], result[first], left[pair[first - 1]], places[pair[first - 1]]
        for held, _, part in self.parts(left):
            near = part.start + np.flatnonzero(places[part] >= 0)
            chance[near] *= np.exp2(held.shares[places[near]] / -STEPS)
            near = near[right[near] >= 0]
            place = held.thirds.find(places[near] * many + right[near], *_ranges(held.pair_pointers, places[near]))
            chance[near[place >= 0]] += np.exp2(held.third_chances[place[place >= 0]] / -STEPS)
        result[inner] = chance[triple]
        return result


def _ranges(pointers: EliasFano, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the followers of each of the rising places ``at`` start and stop."""
    new = np.diff(at, prepend=-1) > 0
    back = np.cumsum(new) - 1
    return pointers.get(at[new])[back], pointers.get(at[new] + 1)[back]


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Hashes in rising order fall into rising shards."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _pairs(sizes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """What stands before each token: the token to the left, or END's value for a text's first."""
    before, starts = np.roll(values, 1), np.cumsum(sizes) - sizes
    before[starts] = values[starts + sizes - 1]
    return before


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _merge_all(pieces: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Different keys of all pieces in rising order, and their total counts."""
    keys, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
    loose: list[tuple[np.ndarray, np.ndarray]] = []
    join = lambda: _merge(np.concatenate([keys, *(x for x, _ in loose)]), np.concatenate([n, *(y for _, y in loose)]))
    for piece in pieces:
        loose.append(piece)
        if sum(len(x) for x, _ in loose) > max(2_000_000, len(keys)):
            keys, n = join()
            loose = []
    return join() if loose else (keys, n)


def _squeeze(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    return tuple(pa.compress(x.tobytes(), "zstd", asbytes=True) for x in (np.diff(keys, prepend=0), counts.astype("<u4")))


def _unsqueeze(size: int, keys: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    return (np.cumsum(np.frombuffer(pa.decompress(keys, 8 * size, "zstd"), "<i8")),
            np.frombuffer(pa.decompress(counts, 4 * size, "zstd"), "<u4").astype(np.int64))


def _stored(chance: np.ndarray) -> bytes:
    return np.minimum(np.round(-np.log2(chance) * STEPS), 65535).astype("<u2").tobytes()


def train(work: Workspace, texts: DataFrame) -> Trie:
    """Learn a model from the column ``text`` (binary) of all rows and write it below the workspace's folder."""
    root = f"{work.root}/trie"

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.unique(token_hashes(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    counts = work.save(texts.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    size = counts.agg(F.count("*"), F.sum("n")).first()
    shards = 1 + max(size[0] // SHARD_WORDS, (size[1] or 0) // SHARD_TOKENS)

    def write_words(rows: pd.DataFrame) -> pd.DataFrame:
        words, n = rows["word"].to_numpy().view(np.uint64), rows["n"].to_numpy()
        order = np.argsort(words)
        write_bytes(f"{root}/{rows['shard'].iloc[0]}/words", words[order].tobytes())
        write_bytes(f"{root}/{rows['shard'].iloc[0]}/counts", n[order].astype("<i8").tobytes())
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "words": [len(rows)]})

    shard = F.shiftrightunsigned(F.shiftrightunsigned("word", 32) * shards, 32)
    held = {r[0]: r[1] for r in counts.withColumn("shard", shard).groupBy("shard").applyInPandas(write_words, "shard long, words long").collect()}
    for k in set(range(shards)) - held.keys():
        for name in ("words", "counts"):
            write_bytes(f"{root}/{k}/{name}", b"")
    first = [0, *np.cumsum([held.get(k, 0) for k in range(shards)]).tolist()]
    tokens = size[1] or 0

    layout = pa.schema([("shard", pa.int64()), ("size", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()),
                        ("third_size", pa.int64()), ("thirds", pa.binary()), ("third_counts", pa.binary())])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Trie(root, first, tokens, trained=False)
        for part in (x.slice(k, TEXTS) for x in batches for k in range(0, x.num_rows, TEXTS)):
            hashes, sizes = token_hashes(part.column(0))
            right = words.number(hashes)[0]
            keys, pair, n = np.unique(_pairs(sizes, right) * first[-1] + right, return_inverse=True, return_counts=True)
            # A text's first word has only its start before it.
            inner = np.delete(np.arange(len(right)), np.cumsum(sizes) - sizes)
            thirds, m = np.unique(pair[inner - 1] * first[-1] + right[inner], return_counts=True)
            cuts = np.searchsorted(keys, np.array(first) * first[-1])
            ends = np.searchsorted(thirds, cuts * first[-1])
            for k, (a, b, c, d) in enumerate(zip(cuts[:-1], cuts[1:], ends[:-1], ends[1:])):
                if b > a:
                    found = (k, int(b - a), *_squeeze(keys[a:b], n[a:b]), int(d - c), *_squeeze(thirds[c:d] - a * first[-1], m[c:d]))
                    yield pa.RecordBatch.from_pylist([dict(zip(layout.names, found))], layout)

    def write_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        k = int(rows["shard"].iloc[0])
        pairs = lambda: (_unsqueeze(*x) for x in zip(rows["size"], rows["keys"], rows["counts"]))
        keys, n = _merge_all(pairs())
        left, own = keys // first[-1] - first[k], Shard(f"{root}/{k}", trained=False)
        starts = np.searchsorted(left, np.arange(first[k + 1] - first[k] + 1))
        Shard.store(f"{root}/{k}", "pointers", EliasFano.encode(starts))
        Shard.store(f"{root}/{k}", "followers", EliasFano.encode(keys - first[k] * first[-1]))
        write_bytes(f"{root}/{k}/chances", _stored(n / (own.counts[left] + np.diff(starts)[left])))

        def placed() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            """Triples by their pair's place among all pairs instead of those of their piece."""
            for (some, _), *x in zip(pairs(), rows["third_size"], rows["thirds"], rows["third_counts"]):
                thirds, m = _unsqueeze(*x)
                yield np.searchsorted(keys, some)[thirds // first[-1]] * first[-1] + thirds % first[-1], m

        thirds, m = _merge_all(placed())
        pair = thirds // first[-1]
        different = np.bincount(pair, minlength=len(keys))
        Shard.store(f"{root}/{k}", "pair-pointers", EliasFano.encode(np.r_[0, np.cumsum(different)]))
        Shard.store(f"{root}/{k}", "thirds", EliasFano.encode(thirds))
        write_bytes(f"{root}/{k}/third-chances", _stored(m / (n + different)[pair]))
        # Nothing follows a text's end, so the share of such pairs is never used.
        write_bytes(f"{root}/{k}/shares", _stored(np.maximum(different, 1) / (n + different)))
        return pd.DataFrame({"shard": [k]})

    texts.mapInArrow(count_pairs, "shard long, size long, keys binary, counts binary, third_size long, thirds binary, third_counts binary").groupBy("shard").applyInPandas(
        write_pairs, "shard long").agg(F.count("*")).first()
    return Trie(root, first, tokens)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score, one row per row of ``docs``.

    Learns from the rows where ``held_out`` is false.  ``base_score`` is the log10 probability by single words,
    ``score`` that of the model.  A null text is an empty one, whose only token is its end.
    """
    work = Workspace(docs.sparkSession, "language-model")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    model = train(work, docs.where(~held_out).select(text))
    root, first, tokens = model.root, model.first.tolist(), model.tokens

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(root, first, tokens)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                hashes, sizes = token_hashes(part.column(2))
                words, counts = trie.number(hashes)
                total = lambda x: pa.array(np.add.reduceat(x, np.cumsum(sizes) - sizes))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(sizes), total((counts > 0).astype(np.int64)),
                     pa.array(np.full(len(sizes), tokens)), total(np.log10(trie.single(counts))),
                     total(np.log10(trie.chances(sizes, words, counts)))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), text).mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
