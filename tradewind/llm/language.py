"""Language identification: word frequencies first, character n-grams for unseen words.

A known word adds its log frequency in each language.  An unseen word falls
back to its longest character n-grams that are known, then to shorter ones.
Word counts come from every labelled document; the model keeps the most
frequent words of each language, so its size is bounded by ``max_words``.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tradewind.llm.batches import bound_batches

UNKNOWN = "und"
MAX_WORDS = 20_000
NGRAM_SIZES = (4, 3, 2, 1)
_WORD = regex.compile(r"\p{L}+")
_CHUNK_CHARS = 1_000_000
# Word counts that a task holds before it passes them on.
_HELD_WORDS = 200_000


def count_words(text: str) -> Counter:
    """Lower-case words (runs of letters) of a whole text with their counts."""
    if len(text) <= _CHUNK_CHARS:
        return Counter(_WORD.findall(text.lower()))
    return Counter(match[0].lower() for match in _WORD.finditer(text))  # one word at a time for a very long text


def word_counts(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(lang, word, n)`` over all rows with a text and a language, summed in each task before the shuffle."""
    def table(totals: dict[str, Counter]) -> pd.DataFrame:
        return pd.DataFrame([(lang, word, n) for lang, words in totals.items() for word, n in words.items()],
                            columns=["lang", "word", "n"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                totals[lang].update(count_words(text))
            if sum(map(len, totals.values())) > _HELD_WORDS:
                yield table(totals)
                totals.clear()
        yield table(totals)

    bound_batches(labelled.sparkSession)
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    return (rows.mapInPandas(count, "lang string, word string, n long")
            .groupBy("lang", "word").agg(F.sum("n").alias("n")))


class Model:
    """Log frequencies per language of words and character n-grams."""

    def __init__(self, rows: list[tuple[str, str, int]]):
        self.languages = sorted({lang for lang, _, _ in rows})
        place = {lang: i for i, lang in enumerate(self.languages)}
        words: dict[str, list[int]] = defaultdict(lambda: [0] * len(place))
        grams: list[dict[str, list[int]]] = [defaultdict(lambda: [0] * len(place)) for _ in NGRAM_SIZES]
        for lang, word, n in rows:
            words[word][place[lang]] += n
            for table, size in zip(grams, NGRAM_SIZES):
                for gram in self.split(word, size):
                    table[gram][place[lang]] += n
        self.words, self.grams = self.log_frequencies(words), [self.log_frequencies(table) for table in grams]

    @staticmethod
    def split(word: str, size: int) -> list[str]:
        """Character n-grams of a word with its borders marked."""
        marked = f"<{word}>" if size > 1 else word
        return [marked[i:i + size] for i in range(len(marked) - size + 1)]

    @staticmethod
    def log_frequencies(counts: dict[str, list[int]]) -> dict[str, tuple[float, ...]]:
        if not counts:
            return {}
        table = np.array(list(counts.values())) + 0.5
        return dict(zip(counts, map(tuple, np.log(table / table.sum(axis=0)).tolist())))

    def score_word(self, word: str) -> tuple[float, ...]:
        """Log frequency per language, from the word or else its longest known n-grams."""
        if (known := self.words.get(word)) is not None:
            return known
        for size, table in zip(NGRAM_SIZES, self.grams):
            if found := [table[gram] for gram in self.split(word, size) if gram in table]:
                return tuple(sum(column) / len(found) for column in zip(*found))
        return (0.0,) * len(self.languages)


class Predictor:
    """Scores whole texts; word scores are kept as rows of one growing matrix."""

    def __init__(self, model: Model, memo_words: int = 200_000):
        self.model, self.memo_words = model, memo_words
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((1024, len(model.languages)))

    def _rows_of(self, words: Counter) -> list[int]:
        rows = list(map(self.rows.get, words))
        if None not in rows:
            return rows
        if len(self.rows) > self.memo_words:
            self.rows.clear()
        for word in words:
            if word not in self.rows:
                if len(self.rows) == len(self.scores):
                    self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
                self.scores[len(self.rows)] = self.model.score_word(word)
                self.rows[word] = len(self.rows)
        return list(map(self.rows.get, words))

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability among the learned ones."""
        counts = count_words(text)
        if not counts or not self.model.languages:
            return UNKNOWN, 0.0
        rows = self._rows_of(counts)
        scores = np.fromiter(counts.values(), float, len(counts)) @ self.scores[rows]
        best = int(scores.argmax())
        return self.model.languages[best], 1.0 / float(np.exp(scores - scores[best]).sum())


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          max_words: int = MAX_WORDS) -> Model:
    """Learn from all labelled rows; keeps the ``max_words`` most frequent words of each language."""
    ranked = word_counts(labelled, text_col, lang_col).withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("n"), "word")))
    return Model([tuple(row) for row in ranked.filter(F.col("rank") <= max_words).select("lang", "word", "n").collect()])


def predict_language(model: Model, df: DataFrame, text: Column) -> Column:
    """Struct ``(lang, score)``; ``und`` with score 0 for a null text or one without letters."""
    # a Python worker keeps the broadcast predictor, and so its word scores, until its tasks no longer use it
    shared = df.sparkSession.sparkContext.broadcast(Predictor(model))

    @pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(shared.value.predict, texts)), columns=["lang", "score"])

    # marked so that a filter on the result does not run the prediction a second time
    return predict.asNondeterministic()(F.coalesce(text, F.lit("")))


def in_held_out_fold(doc_id: Column) -> Column:
    """The third of all documents that is never trained on, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def identify_languages(docs: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` per row of ``docs``, learned from the rows not held out.

    Rows with a null id count as not held out.  Without any labelled row every
    prediction is ``und``.
    """
    held_out = in_held_out_fold(F.col("doc_id"))
    model = train(docs.filter(~held_out), max_words=max_words)
    return (docs.select("doc_id", held_out.alias("held_out"), predict_language(model, docs, F.col("text")).alias("pred"))
            .select("doc_id", "held_out", F.col("pred.lang").alias("lang_pred"), F.col("pred.score").alias("score")))


def keep_identified(docs: DataFrame, min_score: float = 0.5, max_words: int = MAX_WORDS) -> DataFrame:
    """The rows of ``docs`` in a recognisable language; a missing ``lang`` is filled in.

    Texts without a letter, null texts and those with no language likelier than
    ``min_score`` are dropped.  If no row has a language to learn from, all with
    a letter stay.
    """
    model = train(docs, max_words=max_words)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("doc"), predict_language(model, docs, F.col("text")).alias("pred"))
    kept = found.filter((F.col("pred.lang") != UNKNOWN) & (F.col("pred.score") >= min_score))
    return kept.select(F.col("doc").withField("lang", F.coalesce("doc.lang", "pred.lang")).alias("doc")).select("doc.*")
