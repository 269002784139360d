"""Tell content from boilerplate line by line with a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.text_arrays import SPACES, Spans, Texts, distinct_by_text, mix, ngram_hashes, segment_sums, text_slices

#: Characters that count as symbols.
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), np.arange(65, 91))
DIGITS = np.isin(np.arange(256), np.arange(48, 58))
SHOUTS = np.isin(np.arange(256), list(b"!?"))
CONTINUES = np.isin(np.arange(256), np.arange(128, 192))

#: A text fails at once with fewer words, or with more than this percentage of them in repeated windows.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Training: lines in a piece of a text, and most pieces.
PIECE, MOST_PIECES = 64, 6000


@dataclass
class Measures:
    """What the rules and the line model see of some texts."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    lines: Spans
    line_words: np.ndarray
    features: np.ndarray


def _repeats(values: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value occurs again in its text, and whether it occurred before there."""
    keys = mix(values + mix(np.repeat(np.arange(1, len(of), dtype=np.uint64), np.diff(of))))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    any_other, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    any_other[order] = same[1:] | same[:-1]
    before[order] = same[:-1]
    return any_other, before


def measure(texts: Texts) -> Measures:
    """Measure whole texts and their lines."""
    words, lines, data = texts.words(), texts.lines(), texts.data
    hashes = words.hashes()
    windows, of_windows = ngram_hashes(hashes, words.of, 3)
    starts = np.repeat(words.of[:-1] - of_windows[:-1], np.diff(of_windows)) + np.arange(len(windows))
    repeated = _cover(starts[_repeats(windows, of_windows)[0]], len(hashes))

    words_before = np.searchsorted(words.start, np.append(lines.start, len(data)))
    line_words = np.searchsorted(words.start, lines.end) - words_before[:-1]
    filled = line_words > 0
    earlier = np.zeros(len(line_words), bool)
    filled_before = np.concatenate([[0], np.cumsum(filled)])
    earlier[filled] = _repeats(lines.hashes()[filled], filled_before[lines.of])[1]

    def in_lines(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return sums[lines.end] - sums[lines.start]

    several = np.maximum(line_words, 1)
    of_line_words = np.append(words_before[:-1], len(hashes))
    _, distinct = distinct_by_text(hashes, of_line_words)
    chars = np.maximum(in_lines(~SPACES[data] & ~CONTINUES[data]), 1)
    covered = segment_sums(repeated.astype(np.int64), of_line_words)
    features = np.stack([
        np.ones(len(several)), np.minimum(in_lines(SYMBOLS[data]) / several, 1), in_lines(UPPER[data]) / chars, np.minimum(in_lines(SHOUTS[data]) / several, 1),
        in_lines(DIGITS[data]) / chars, 1 - np.diff(distinct) / several, covered / several, earlier, ~filled, np.log1p(line_words) / 5, np.minimum(chars / several, 40) / 10,
    ], 1)
    inside = ~SPACES[data] & ~CONTINUES[data]
    return Measures(words.counts(), segment_sums(inside.astype(np.int64), texts.offsets), segment_sums(SYMBOLS[data].astype(np.int64), texts.offsets),
                    segment_sums(earlier.astype(np.int64), lines.of), segment_sums(repeated.astype(np.int64), words.of), lines, line_words, features)


def _cover(starts: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a three-word window that begins at one of ``starts``."""
    covered = np.zeros(n + 2, bool)
    for i in range(3):
        covered[starts + i] = True
    return covered[:n]


@dataclass
class LineModel:
    """Weights of a two-label chain: 0 is boilerplate, 1 is content."""

    weights: np.ndarray
    steps: np.ndarray

    def content_lines(self, features: np.ndarray, of: np.ndarray) -> np.ndarray:
        """The most likely labels of each text's lines (Viterbi), texts side by side, line after line."""
        scores = features @ self.weights
        labels = np.zeros(len(scores), bool)
        from_boilerplate = np.zeros((len(scores), 2), bool)
        order = np.argsort(-np.diff(of), kind="stable")
        lengths, first = np.diff(of)[order], of[:-1][order]
        best = np.zeros((len(order), 2))
        for t in range(int(lengths[0]) if len(lengths) else 0):
            n = int(np.searchsorted(-lengths, -t, "left"))
            at = first[:n] + t
            if t:
                via = best[:n, :, None] + self.steps
                from_boilerplate[at] = via[:, 0] >= via[:, 1]
                best[:n] = via.max(1)
            best[:n, 1] += scores[at]
        state = best[:, 1] > best[:, 0]
        for t in range(int(lengths[0]) - 1 if len(lengths) else -1, -1, -1):
            n = int(np.searchsorted(-lengths, -t, "left"))
            at = first[:n] + t
            labels[at] = state[:n]
            state[:n] = ~from_boilerplate[at, state[:n].astype(int)]
        return labels


def fit_line_model(pieces: list[np.ndarray], labels: np.ndarray, rounds: int = 150, penalty: float = 1e-4) -> LineModel:
    """Fit the chain to pieces of lines by the likelihood of their labels; all lines of a piece have its text's label.

    Without pieces, the model labels every line as content.
    """
    if not pieces:
        return LineModel(np.eye(11)[0], np.zeros((2, 2)))
    longest = max(map(len, pieces))
    x = np.zeros((longest, len(pieces), pieces[0].shape[1]))
    real = np.zeros((longest, len(pieces)), bool)
    for i, piece in enumerate(pieces):
        x[: len(piece), i], real[: len(piece), i] = piece, True
    label = labels.astype(int)
    total, following = real.sum(), np.maximum(real.sum(0) - 1, 0)
    seen_steps = np.zeros((2, 2))
    np.add.at(seen_steps, (label, label), following)
    theta, mean, square = np.zeros(x.shape[2] + 4), 0.0, 0.0
    for i in range(1, rounds + 1):
        w, steps = theta[:-4], theta[-4:].reshape(2, 2)
        score = np.stack([np.zeros_like(real, float), x @ w], 2)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            ahead[t] += np.where(real[t][:, None], np.logaddexp(ahead[t - 1, :, :1] + steps[0], ahead[t - 1, :, 1:] + steps[1]), 0)
        for t in range(longest - 2, -1, -1):
            after = behind[t + 1] + score[t + 1]
            behind[t] = np.where(real[t + 1][:, None], np.logaddexp(after[:, :1] + steps[:, 0], after[:, 1:] + steps[:, 1]), 0)
        norm = np.logaddexp(ahead[0, :, 0] + behind[0, :, 0], ahead[0, :, 1] + behind[0, :, 1])
        content = np.where(real, np.exp(ahead[..., 1] + behind[..., 1] - norm), 0)
        pairs = np.exp(ahead[:-1, :, :, None] + steps + (behind + score)[1:, :, None, :] - norm[:, None, None]) * real[1:, :, None, None]
        slope = np.concatenate([np.einsum("tsf,ts->f", x, real * label - content), (seen_steps - pairs.sum((0, 1))).ravel()]) / total - penalty * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + 0.2 * mean / (1 - 0.9**i) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return LineModel(theta[:-4], theta[-4:].reshape(2, 2))


def train_on_labels(docs: DataFrame, labels: DataFrame, most_documents: int = 2000) -> LineModel:
    """Fit the line model to the documents that ``labels(doc_id, quality)`` calls good (1) or bad (0).

    At most ``most_documents`` labelled documents are used, chosen by a hash of
    their ids, and of them at most MOST_PIECES pieces of PIECE lines. If no document is labelled, all lines count
    as content, and only the rules on words and repetition reject texts.
    """
    chosen = labels.where("doc_id is not null and quality is not null").select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch["text"]):
                found = measure(texts)
                cuts = [(i, a, min(a + PIECE, b)) for i, (a, b) in enumerate(zip(found.lines.of[:-1], found.lines.of[1:])) for a in range(a, b, PIECE)]
                take = pa.array([row + i for i, _, _ in cuts], pa.int64())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(take), batch["quality"].take(take), pa.array([int(a) for _, a, _ in cuts], pa.int64()),
                                                  pa.array([found.features[a:b].astype(np.float32).tobytes() for _, a, b in cuts], pa.binary())], ["doc_id", "quality", "line", "features"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.mapInArrow(describe, "doc_id long, quality int, line long, features binary").orderBy(F.xxhash64("doc_id", "line"), "doc_id", "line", "features").limit(MOST_PIECES).collect()
    return fit_line_model([np.frombuffer(r.features, np.float32).reshape(-1, 11).astype(float) for r in rows], np.array([r.quality for r in rows]))


def _judge(texts: Texts, model: LineModel, least_content: float) -> tuple[Measures, np.ndarray, np.ndarray, np.ndarray]:
    """Measures, share of words in content lines, whether the text fails at once, and whether it is kept."""
    m = measure(texts)
    share = segment_sums(m.line_words * model.content_lines(m.features, m.lines.of), m.lines.of) / np.maximum(m.n_words, 1)
    failed = (m.n_words < LEAST_WORDS) | (100 * m.n_repeat_words > MOST_REPEATED * m.n_words)
    return m, share, failed, ~failed & (share >= least_content)


def judge_quality(docs: DataFrame, model: LineModel, least_content: float = 0.5) -> DataFrame:
    """One row per row of ``docs(doc_id, text)`` with its measures and whether to keep it.

    A text with too few words or too many repeated ones fails (base_failed). Others
    are kept when at least ``least_content`` of their words stand in lines that the
    model labels as content. Null text counts as empty and fails.
    """
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch["text"]):
                m, share, failed, kept = _judge(texts, model, least_content)
                columns = [m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, failed, kept, share]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(texts)), *map(pa.array, columns)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, content_share double")


def keep_good(docs: DataFrame, model: LineModel, least_content: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is kept by ``judge_quality``, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [_judge(texts, model, least_content)[3] for _, texts in text_slices(batch["text"])]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0, bool), *kept])))

    return docs.mapInArrow(keep, docs.schema)
