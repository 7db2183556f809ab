"""A hidden Markov language model, trained by Baum-Welch over all partitions of a corpus.

A text is a chain of word classes that ends in an end token. Frequent words are classes of
their own; all others share classes by their last letters, and inside such a class words
have smoothed corpus frequencies. So every text has a proper probability, and training
keeps no more than ``STATES`` times ``CLASSES`` numbers.

Each task adds up the expected counts of its texts; Spark sums them, and the driver turns
the sums into the next model. Both training and scoring treat a text as one chain, however
long it is: the states before and after each piece of a long text follow from products of
small matrices, so that its pieces can then be worked off side by side, a bounded number of
words at a time.
Word counts needed for that are sent along for the most frequent words and joined for the
rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import lockstep, mix, scan_words, split_batches
from quarry.tables import written

STATES, OWN_CLASSES, SHARED_CLASSES = 8, 4096, 1024
CLASSES = OWN_CLASSES + SHARED_CLASSES + 1
END_CLASS, END_CODE = CLASSES - 1, -1
SMOOTHING = 0.1
#: Word counts sent to every executor; the counts of rarer words are joined.
FREQUENT_WORDS = 1 << 18
#: Long texts are worked off in pieces of this many words, and so many words are held at once.
PIECE, WORDS_AT_ONCE = 2048, 1 << 20
TEXT_BYTES = 8 << 20
_SLOTS = 1 << 18


@dataclass
class Vocabulary:
    """Corpus counts: the frequent words by code, totals, and the share of each class."""

    codes: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    own: np.ndarray
    own_codes: np.ndarray
    weight: np.ndarray
    kinds: np.ndarray


@dataclass
class Model:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def shared_class(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Class of a word by its last two bytes, A-Z taken as a-z."""
    fold = np.arange(256)
    fold[65:91] += 32
    last = fold[data[end - 1]]
    before = np.where(end - start > 1, fold[data[np.maximum(end - 2, 0)]], 0)
    return OWN_CLASSES + (last * 37 + before * 101) % SHARED_CLASSES


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of each word code (with its shared class) and of the end token, summed by task first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in split_batches(b, size=4 * TEXT_BYTES)):
            words = scan_words(batch.column(0), lower=True)
            codes, at, n = np.unique(words.code.view(np.int64), return_index=True, return_counts=True)
            kind = shared_class(words.data, words.start[at], words.end[at])
            yield pa.record_batch({"code": pa.array(np.append(codes, END_CODE)), "kind": pa.array(np.append(kind, END_CLASS).astype(np.int32)),
                                   "n": pa.array(np.append(n, batch.num_rows))})

    return docs.select("text").mapInArrow(run, "code long, kind int, n long").groupBy("code").agg(
        F.min("kind").alias("kind"), F.sum("n").alias("n"))


def summarise(counts: DataFrame) -> Vocabulary:
    """Collect what scoring needs of a written table of word counts; its size doesn't depend on the corpus."""
    steps = counts.groupBy("n").count().orderBy(F.desc("n")).limit(FREQUENT_WORDS).toPandas()
    fits = steps["n"][steps["count"].cumsum() <= FREQUENT_WORDS]
    top = counts.where(F.col("n") >= int(fits.min()) if len(fits) else F.lit(False)).where(F.col("code") != END_CODE).toPandas()
    ranked = top.sort_values(["n", "code"], ascending=[False, True])["code"].to_numpy(np.int64)[:OWN_CLASSES].view(np.uint64)
    own = np.full(_SLOTS, -1, np.int16)
    slots = (ranked >> np.uint64(46)).astype(np.int64)
    own[slots[::-1]] = np.arange(len(ranked), dtype=np.int16)[::-1]  # the more frequent word keeps a slot
    alone = {int(c) for c in ranked[own[slots] == np.arange(len(ranked))].view(np.int64)}
    kinds = counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    weight, words = np.zeros(CLASSES), np.zeros(CLASSES)
    weight[kinds["kind"]], words[kinds["kind"]] = kinds["n"], kinds["words"]
    tokens, distinct = int(weight.sum()), int(words.sum())
    for code, kind, n in zip(top["code"], top["kind"], top["n"]):
        if code in alone:
            weight[kind] -= n
            words[kind] -= 1
            weight[own[int(np.int64(code).view(np.uint64)) >> 46]] = n
    top = top.sort_values("code")
    return Vocabulary(top["code"].to_numpy(np.int64), top["n"].to_numpy(np.int64), tokens, distinct, own, ranked, weight, words)


def observe(texts: pa.Array, known: Vocabulary) -> tuple:
    """Words of the texts, the class of each, and the class chains with their ends."""
    words = scan_words(texts, lower=True)
    place = known.own[(words.code >> np.uint64(46)).astype(np.int64)]
    alone = place >= 0
    if len(known.own_codes):
        alone &= known.own_codes[np.maximum(place, 0)] == words.code
    kind = np.where(alone, place, shared_class(words.data, words.start, words.end))
    first = words.first + np.arange(len(words.first))
    chain = np.full(first[-1], END_CLASS)
    chain[np.arange(len(kind)) + words.text_of_word] = kind
    return words, alone, kind, chain, first


def forward(model: Model, chain: np.ndarray, first: np.ndarray, keep: bool,
            prior: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
    """Scaled forward recursion over all chains: natural log-likelihoods and, if wanted, state shares and scales.

    ``prior`` has the state shares that each chain begins with, those of a text's start if it isn't given.
    """
    order, active = lockstep(first)
    begin = first[:-1][order]
    total = np.zeros(len(order))
    shares = np.zeros((len(chain), len(model.start))) if keep else None
    scales = np.ones(len(chain)) if keep else None
    emits = np.ascontiguousarray(model.emits.T)
    now = np.tile(model.start, (len(order), 1)) if prior is None else prior[order]
    for step, k in enumerate(active.tolist()):
        at = begin[:k] + step
        now = (now[:k] @ model.moves if step else now[:k]) * emits[chain[at]]
        scale = now.sum(axis=1)
        now /= scale[:, None]
        total[:k] += np.log(scale)
        if keep:
            shares[at], scales[at] = now, scale
    out = np.zeros(len(order))
    out[order] = total
    return out, shares, scales


def piece_products(model: Model, chain: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """For each piece the matrix, up to a factor, that takes state shares at its first word to those at its last."""
    order, active = lockstep(np.concatenate([[0], np.cumsum(length)]))
    begin, size = begin[order], len(model.start)
    emits = np.ascontiguousarray(model.emits.T)
    now = np.tile(np.eye(size), (len(order), 1, 1))
    for step, k in enumerate(active.tolist()):
        part = now[:k]
        if step:
            part[:] = (part.reshape(-1, size) @ model.moves).reshape(part.shape)
        part *= emits[chain[begin[:k] + step]][:, None, :]
        if step % 8 == 7:
            part /= part.sum(axis=(1, 2), keepdims=True)
    out = np.empty_like(now)
    out[order] = now / now.sum(axis=(1, 2), keepdims=True)
    return out


@dataclass
class Pieces:
    """Texts in pieces: where each begins (and the last ends), whether a text begins there, and what surrounds it.

    ``before`` has the state shares at the word before a piece (zeros where a text begins),
    ``after`` how likely each state at the piece's last word makes the rest of the text, up to a factor.
    """

    first: np.ndarray
    head: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def prior(self, model: Model) -> np.ndarray:
        return np.where(self.head[:, None], model.start, self.before @ model.moves)


def cut_chains(model: Model, chain: np.ndarray, first: np.ndarray, look_ahead: bool) -> Pieces:
    """Cut long texts into pieces; ``after`` is worked out only with ``look_ahead``."""
    many = -(-np.diff(first) // PIECE)
    number = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    cuts = np.append(np.repeat(first[:-1], many) + number * PIECE, first[-1])
    found = Pieces(cuts, number == 0, np.zeros((len(number), len(model.start))), np.ones((len(number), len(model.start))))
    split = np.flatnonzero(np.repeat(many > 1, many))
    if not len(split):
        return found
    products = dict(zip(split.tolist(), piece_products(model, chain, cuts[split], np.diff(cuts)[split])))
    inner = split[~found.head[split]].tolist()
    for i in inner:
        start = model.start if found.head[i - 1] else found.before[i - 1] @ model.moves
        now = start @ products[i - 1]
        found.before[i] = now / now.sum()
    for i in reversed(inner) if look_ahead else ():
        now = model.moves @ (products[i] @ found.after[i])
        found.after[i - 1] = now / now.sum()
    return found


def likelihoods(model: Model, chain: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural log-likelihood of each text."""
    pieces = cut_chains(model, chain, first, look_ahead=False)
    if not len(pieces.head):
        return np.zeros(0)
    return np.add.reduceat(forward(model, chain, pieces.first, False, pieces.prior(model))[0], np.flatnonzero(pieces.head))


def expected_counts(model: Model, chain: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Expected starts, moves and emissions (one row each, states after each other) of the texts."""
    pieces = cut_chains(model, chain, first, look_ahead=True)
    prior, size = pieces.prior(model), len(model.start)
    emits = np.ascontiguousarray(model.emits.T)
    starts, moves, emitted = np.zeros(size), np.zeros((size, size)), np.zeros((size, model.emits.shape[1]))
    lo = 0
    while lo < len(prior):
        hi = max(lo + 1, int(np.searchsorted(pieces.first, pieces.first[lo] + WORDS_AT_ONCE, "right")) - 1)
        part = chain[pieces.first[lo]: pieces.first[hi]]
        cuts = pieces.first[lo: hi + 1] - pieces.first[lo]
        _, shares, scales = forward(model, part, cuts, True, prior[lo:hi])
        order, active = lockstep(cuts)
        begin, last = cuts[:-1][order], cuts[1:][order] - 1
        back = pieces.after[lo:hi][order]
        back /= (shares[last] * back).sum(axis=1, keepdims=True)
        for step in range(len(active) - 1, 0, -1):
            at = begin[:active[step]] + step
            own = back[:len(at)]
            ahead = emits[part[at]] * own / scales[at][:, None]
            shares[at] *= own
            moves += shares[at - 1].T @ ahead
            back[:len(at)] = ahead @ model.moves.T
        moves += pieces.before[lo:hi][order].T @ (emits[part[begin]] * back / scales[begin][:, None])
        shares[begin] *= back
        starts += shares[cuts[:-1][pieces.head[lo:hi]]].sum(axis=0)
        emitted += [np.bincount(part, weights=shares[:, s], minlength=emitted.shape[1]) for s in range(size)]
        lo = hi
    return np.concatenate([starts, (moves * model.moves).ravel(), emitted.ravel()])


def first_model(known: Vocabulary) -> Model:
    """States that tend to stay and differ slightly in what they emit, equal in every run."""
    share = (known.weight + SMOOTHING) / (known.weight + SMOOTHING).sum()
    noise = mix(np.arange(1, STATES * CLASSES + 1, dtype=np.uint64)).reshape(STATES, CLASSES) / 2.0**64
    emits = share * (0.5 + noise)
    moves = np.full((STATES, STATES), 0.04 / (STATES - 1)) + np.eye(STATES) * (0.96 - 0.04 / (STATES - 1))
    return Model(np.full(STATES, 1 / STATES), moves, emits / emits.sum(axis=1, keepdims=True))


def train(docs: DataFrame, known: Vocabulary, rounds: int, report: Callable[[int, Model], None] | None = None) -> Model:
    """Baum-Welch over all texts of ``docs``."""
    model, context = first_model(known), docs.sparkSession.sparkContext
    words = context.broadcast(known)
    for number in range(rounds):
        shared = context.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(STATES * (1 + STATES + CLASSES))
            for batch in (p for b in batches for p in split_batches(b)):
                *_, chain, first = observe(batch.column(0), words.value)
                sums += expected_counts(shared.value, chain, first)
            some = np.flatnonzero(sums)
            yield pa.record_batch({"slot": pa.array(some), "x": pa.array(sums[some])})

        rows = docs.select("text").mapInArrow(run, "slot long, x double").groupBy("slot").agg(F.sum("x").alias("x")).toPandas()
        sums = np.zeros(STATES * (1 + STATES + CLASSES))
        sums[rows["slot"]] = rows["x"]
        start, moves, emits = np.split(sums, [STATES, STATES * (STATES + 1)])
        emits = emits.reshape(STATES, CLASSES) + SMOOTHING * (known.weight + 1) / (known.weight + 1).sum() * STATES
        moves = moves.reshape(STATES, STATES) + SMOOTHING
        model = Model((start + SMOOTHING) / (start + SMOOTHING).sum(), moves / moves.sum(axis=1, keepdims=True),
                      emits / emits.sum(axis=1, keepdims=True))
        if report:
            report(number, model)
    return model


def score(docs: DataFrame, training: DataFrame, rounds: int = 4) -> DataFrame:
    """Log10 probability of every text in ``docs`` under a model learned from ``training``.

    Words are what white space separates, with A-Z in lower case; each text ends in one end
    token. Reads doc_id and text; other columns are ignored. Returns doc_id, n_tokens,
    n_known (tokens that occur in training), train_tokens, base_score (under smoothed word
    frequencies alone) and score (under the hidden Markov model), one row per input row. A
    null text counts as empty: it has the end token only. Without training texts all words
    are unknown.
    """
    counts = written(count_words(training), "word-counts")
    known = summarise(counts)
    model = train(training, known, rounds)
    context = docs.sparkSession.sparkContext
    words_of, model_of = context.broadcast(known), context.broadcast(model)
    base_total = np.log10(known.tokens + SMOOTHING * (known.distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = words_of.value, model_of.value
        inside = np.log10(known.weight + SMOOTHING * (known.kinds + 1))
        end_count = known.weight[END_CLASS]
        for batch in (p for b in batches for p in split_batches(b, size=TEXT_BYTES)):
            words, alone, kind, chain, first = observe(batch.column(1), known)
            likelihood = likelihoods(model, chain, first) / np.log(10)
            code = words.code.view(np.int64)
            at = np.minimum(np.searchsorted(known.codes, code), max(len(known.codes) - 1, 0))
            frequent = known.codes[at] == code if len(known.codes) else np.zeros(len(code), bool)
            weight = np.zeros(len(code))
            weight[frequent] = np.log10(known.counts[at[frequent]] + SMOOTHING)
            sums = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(x)])[words.first])
            n = np.diff(words.first) + 1
            rare = np.flatnonzero(~frequent)
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_tokens": pa.array(n),
                "n_known": pa.array(sums(frequent).astype(np.int64) + int(end_count > 0)),
                "base": pa.array(sums(weight) + np.log10(end_count + SMOOTHING) - n * base_total),
                "model": pa.array(likelihood + sums(np.where(alone, 0.0, weight - inside[kind]))),
                "rare": pa.ListArray.from_arrays(np.searchsorted(rare, words.first).astype(np.int32), pa.array(code[rare]))})

    local = written(docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base double, model double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = local.select("row", F.explode("rare").alias("code")).groupBy("row", "code").agg(F.count("*").alias("times"))
    rare = rare.join(counts.select("code", "n"), "code", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("seen"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("weight"))
    weight = F.coalesce("weight", F.lit(0.0))
    return local.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"), (F.col("base") + weight).alias("base_score"),
        (F.col("model") + weight).alias("score"))
