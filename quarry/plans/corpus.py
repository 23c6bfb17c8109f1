"""Corpus statistics over raw article lines: word and pair counts, anagram classes, anchored
bigrams and collocations ranked by normalized pointwise mutual information (NPMI).

Three tokenizers are used, as each statistic defines its own (see ``functions.text``): ASCII
letter runs for words and anagrams, letters-only tokens for anchored bigrams, and letter-digit
tokens for collocations. Tokens are produced once per article as an array column; pairs are
formed inside the array, so they never span articles, and arrays are filtered before they are
exploded.
"""

from __future__ import annotations

from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ..functions.formatting import bigram_text, word_count_list
from ..functions.text import (adjacent_pairs, alnum_tokens, alpha_tokens, anagram_signature,
                              letter_words, non_empty_pairs, remove_listed)
from ..operators.ranking import number_within_groups, top_k, top_n_per_group
from ..session import checkpoint_root, output_dir, stored
from ..sources.tables import read_table
from ..sources.text import split_article_lines as split_lines

# Stop lists up to this size are inlined as a literal array; longer ones are anti-joined.
INLINE_STOP_WORDS = 10_000


def articles(spark: SparkSession, data_dir: str, spread: bool = True) -> DataFrame:
    """Kept corpus lines as (line_id, article_id, text); with ``spread``, a scan with too few
    partitions is first spread over all cores for the tokenizers that follow."""
    lines = read_table(spark, data_dir, "article_lines", spread_by="line_id" if spread else None)
    return split_lines(lines)


def split_article_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines to (line_id, article_id, text); lines without exactly two tab-separated fields
    after stripping outer whitespace are dropped."""
    return articles(spark, data_dir, spread=False)


# DuckDB fragments stating the same tokenization.
_SQL_ARTICLES = """
a AS (SELECT line_id, f[1] AS article_id, f[2] AS text FROM (
        SELECT line_id, string_split(regexp_replace(line, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$',
                                                    '', 'g'), chr(9)) AS f FROM article_lines)
      WHERE len(f) = 2)"""
_SQL_TRIMMED = "regexp_replace(text, '^[^A-Za-z0-9_]+|[^A-Za-z0-9_]+$', '', 'g')"
_SQL_ALPHA = (f"string_split(lower(regexp_replace({_SQL_TRIMMED}, '[^A-Za-z \\t\\n\\x0B\\f\\r]', "
              "'', 'g')), ' ')")
_SQL_ALNUM = (f"list_transform(list_filter(string_split({_SQL_TRIMMED}, ' '), lambda x: x <> ''), "
              "lambda x: lower(regexp_replace(x, '[^A-Za-z0-9 \\t\\n\\x0B\\f\\r]', '', 'g')))")
_SQL_WORDS = "words AS (SELECT lower(unnest(regexp_extract_all(text, '[A-Za-z]+'))) AS word FROM a)"

SPLIT_ARTICLE_LINES_SQL = f"WITH {_SQL_ARTICLES} SELECT line_id, article_id, text FROM a"


# --- words and anagram classes -----------------------------------------------------------------

def word_counts_of(arts: DataFrame) -> DataFrame:
    """Occurrences of every word (ASCII letter run, lower-cased)."""
    return (arts.select(F.explode(letter_words(F.col("text"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts_of(articles(spark, data_dir))


WORD_COUNTS_SQL = f"WITH {_SQL_ARTICLES}, {_SQL_WORDS} SELECT word, count(*) AS cnt FROM words GROUP BY word"


def _signed_word_counts(arts: DataFrame, min_len: int) -> DataFrame:
    """(word, cnt, signature), checkpointed: vocabulary-sized, and read for totals and words."""
    checkpoint_root(arts.sparkSession)
    return (word_counts_of(arts).where(F.length("word") >= min_len)
            .withColumn("signature", anagram_signature(F.col("word")))
            .checkpoint(eager=True))


def _class_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("signature").agg(F.sum("cnt").cast("long").alias("total"))


def _leading_words(counts: DataFrame, keys: list[str], top_words: int | None) -> DataFrame:
    """The words of each class as text, by count descending, then word descending."""
    order = [F.desc("cnt"), F.desc("word")]
    if top_words is None:
        leading = counts.withColumn("_r", F.row_number().over(
            Window.partitionBy("signature").orderBy(*order)))
    else:
        leading = top_n_per_group(counts, ["signature"], order, top_words, "_r")
    return (leading.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct("_r", "word", "cnt"))).alias("_w"))
            .select(*keys, word_count_list(F.col("_w")).alias("words")))


def anagram_classes_of(arts: DataFrame, min_len: int = 3, top_words: int | None = 5
                       ) -> DataFrame:
    """Every anagram class: signature, total count of all its words, and its leading words
    rendered 'word:count;' by count descending, then word descending.

    Words are counted once and signed once per distinct word. The per-class word list is cut
    to ``top_words`` by a window limit that also runs before the shuffle, so a class with a
    huge number of words never gathers them in one place; ``None`` lists every word."""
    counts = _signed_word_counts(arts, min_len)
    totals, lists = _class_totals(counts), _leading_words(counts, ["signature"], top_words)
    return totals.join(lists, "signature").select("signature", "total", "words")


def top_words_per_anagram_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return anagram_classes_of(articles(spark, data_dir))


_SQL_CLASSES = f"""
{_SQL_ARTICLES}, {_SQL_WORDS},
wc AS (SELECT word, count(*) AS cnt FROM words WHERE length(word) >= 3 GROUP BY word),
sg AS (SELECT word, cnt, array_to_string(list_sort(string_split(word, '')), '') AS signature FROM wc),
rk AS (SELECT *, row_number() OVER (PARTITION BY signature ORDER BY cnt DESC, word DESC) AS r FROM sg),
cl AS (SELECT signature, CAST(sum(cnt) AS BIGINT) AS total,
              string_agg(CASE WHEN r <= 5 THEN word || ':' || CAST(cnt AS VARCHAR) || ';' END, ''
                         ORDER BY r) AS words
       FROM rk GROUP BY signature)"""

TOP_WORDS_PER_ANAGRAM_CLASS_SQL = f"WITH {_SQL_CLASSES} SELECT signature, total, words FROM cl"


def top_anagram_classes_of(arts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` classes with the largest totals, ties by signature."""
    counts, order = _signed_word_counts(arts, 3), [F.desc("total"), F.asc("signature")]
    # Classes are ranked by their totals first; word lists are built for these k alone.
    best = top_k(_class_totals(counts), order, k)
    return _leading_words(counts.join(F.broadcast(best), "signature"), ["signature", "total"],
                          5).orderBy(*order)


def top_anagram_classes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The ten most frequent anagram classes; also written as tab-separated text lines."""
    best = top_anagram_classes_of(articles(spark, data_dir))
    checkpoint_root(spark)
    best = best.checkpoint(eager=True)
    (best.select(F.concat_ws("\t", "signature", F.col("total").cast("string"), "words"))
     .coalesce(1).write.mode("overwrite").text(out or output_dir(spark, "anagram_classes")))
    return best


TOP_ANAGRAM_CLASSES_SQL = f"""
WITH {_SQL_CLASSES} SELECT signature, total, words FROM cl ORDER BY total DESC, signature LIMIT 10
"""


def approx_word_counts(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    """Words with at least ``support`` of all word occurrences, with their counts.

    Counting is a map-side partial aggregation, so each task ships one row per distinct word it
    saw; the counts are exact, which is within any stated error."""
    arts = articles(spark, data_dir)
    total = arts.select(F.size(letter_words(F.col("text"))).alias("n")).agg(F.sum("n")).first()[0]
    return (word_counts_of(arts).where(F.col("cnt") >= F.lit(support * (total or 0)))
            .select("word", F.col("cnt").alias("cnt_estimate")))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary size (HyperLogLog++ with 0.5% standard error)."""
    words = articles(spark, data_dir).select(F.explode(letter_words(F.col("text"))).alias("w"))
    return words.agg(F.approx_count_distinct("w", 0.005).cast("long").alias("words_estimate"))


# --- pairs -------------------------------------------------------------------------------------

def anchored_bigram_counts_of(arts: DataFrame, anchor: str = "narodnaya",
                              skip_last_pair: bool = False) -> DataFrame:
    """Counts of adjacent pairs whose first token is ``anchor`` (letters-only tokens, empty
    tokens break pairs), ordered by 'first_second'. ``skip_last_pair`` ignores each text's
    last pair."""
    tokens = arts.select(alpha_tokens(F.col("text")).alias("t"))
    t = F.col("t")
    if skip_last_pair:
        tokens = tokens.select(F.slice(t, 1, F.greatest(F.size(t) - 1, F.lit(0))).alias("t"))
    pairs = F.filter(adjacent_pairs(t), lambda p: (p["w1"] == anchor) & (p["w2"] != ""))
    return (tokens.select(F.explode(pairs).alias("p"))
            .select(bigram_text(F.col("p.w1"), F.col("p.w2")).alias("bigram"))
            .groupBy("bigram").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy("bigram"))


def anchored_bigram_counts(spark: SparkSession, data_dir: str, anchor: str = "narodnaya"
                           ) -> DataFrame:
    return anchored_bigram_counts_of(articles(spark, data_dir), anchor)


ANCHORED_BIGRAM_COUNTS_SQL = f"""
WITH {_SQL_ARTICLES}, tok AS (SELECT {_SQL_ALPHA} AS t FROM a),
p AS (SELECT t[i] AS w1, t[i + 1] AS w2 FROM (SELECT t, unnest(range(1, len(t))) AS i FROM tok))
SELECT w1 || '_' || w2 AS bigram, count(*) AS cnt FROM p WHERE w1 = 'narodnaya' AND w2 <> ''
GROUP BY 1 ORDER BY 1
"""


def bigram_counts_of(arts: DataFrame) -> DataFrame:
    """Occurrences of every adjacent pair of non-empty collocation tokens, no stop list."""
    tokens = arts.select(alnum_tokens(F.col("text")).alias("t"))
    return (tokens.select(F.explode(non_empty_pairs(F.col("t"))).alias("p"))
            .groupBy(F.col("p.w1").alias("word1"), F.col("p.w2").alias("word2"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bigram_counts_of(articles(spark, data_dir))


_SQL_ALNUM_PAIRS = f"""
tok AS (SELECT line_id, {_SQL_ALNUM} AS t FROM a),
p AS (SELECT t[i] AS w1, t[i + 1] AS w2 FROM (SELECT t, unnest(range(1, len(t))) AS i FROM tok))"""

BIGRAM_COUNTS_SQL = f"""
WITH {_SQL_ARTICLES}, {_SQL_ALNUM_PAIRS}
SELECT w1 AS word1, w2 AS word2, count(*) AS cnt FROM p WHERE w1 <> '' AND w2 <> '' GROUP BY 1, 2
"""


def corpus_totals_of(arts: DataFrame) -> DataFrame:
    """Kept lines, tokens (Nw) and adjacent pairs (Nb) of the collocation tokenizer, before any
    stop-word removal and with empty-after-deletion tokens included."""
    n = F.size("t")
    return arts.select(alnum_tokens(F.col("text")).alias("t")).agg(F.count(F.lit(1)).alias("articles"),
                    F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("tokens"),
                    F.coalesce(F.sum(F.greatest(n - 1, F.lit(0))), F.lit(0)).cast("long")
                    .alias("pairs"))


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_totals_of(articles(spark, data_dir))


CORPUS_TOTALS_SQL = f"""
WITH {_SQL_ARTICLES}, tok AS (SELECT {_SQL_ALNUM} AS t FROM a)
SELECT (SELECT count(*) FROM a) AS articles, CAST(coalesce(sum(len(t)), 0) AS BIGINT) AS tokens,
       CAST(coalesce(sum(greatest(len(t) - 1, 0)), 0) AS BIGINT) AS pairs FROM tok
"""


def _without_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``kept``: the token array without stop words, order and repeats kept. Short stop
    lists are inlined; a long one is anti-joined token by token and the survivors regathered
    per article (an article is already one row, so its group is bounded by that row)."""
    words = stop_words.select("word").distinct()
    listed = [r[0] for r in words.limit(INLINE_STOP_WORDS + 1).collect()]
    if len(listed) <= INLINE_STOP_WORDS:
        return tokens.withColumn("kept", remove_listed(F.col("t"), listed))
    exploded = tokens.select("line_id", F.posexplode("t").alias("i", "word"))
    survivors = (exploded.join(words, "word", "left_anti").groupBy("line_id")
                 .agg(F.sort_array(F.collect_list(F.struct("i", "word"))).alias("_k"))
                 .select("line_id", F.transform("_k", lambda e: e["word"]).alias("kept")))
    return (tokens.join(survivors, "line_id", "left")
            .withColumn("kept", F.coalesce("kept", F.array().cast("array<string>"))))


def npmi_scores_of(arts: DataFrame, stop_words: DataFrame, min_count: int = 500) -> DataFrame:
    """NPMI of every pair of non-empty tokens seen at least ``min_count`` times.

    Nw and Nb are token and pair totals before stop-word removal; c(w) and c(a, b) are counted
    after it, so a pair may bridge a removed word. One scan of the corpus feeds all three
    counts: each article emits its words, its pairs and its two totals as tagged rows into a
    single aggregation, which is checkpointed and then split. Scores are not clamped and may
    exceed 1; a pair with Pab = 1 has no defined score (NULL)."""
    spark = arts.sparkSession
    tokens = arts.select("line_id", alnum_tokens(F.col("text")).alias("t"))
    tokens = _without_stop_words(tokens, stop_words)

    def item(kind: int, w1, w2, n):
        return F.struct(F.lit(kind).alias("kind"), w1.cast("string").alias("w1"),
                        w2.cast("string").alias("w2"), n.cast("long").alias("n"))
    none = F.lit(None)
    items = F.concat(
        F.transform("kept", lambda w: item(0, w, none, F.lit(1))),
        F.transform(non_empty_pairs(F.col("kept")), lambda p: item(1, p["w1"], p["w2"], F.lit(1))),
        F.array(item(2, none, none, F.size("t")),
                item(3, none, none, F.greatest(F.size("t") - 1, F.lit(0)))))
    checkpoint_root(spark)
    counts = (tokens.select(F.explode(items).alias("x")).select("x.*")
              .groupBy("kind", "w1", "w2").agg(F.sum("n").alias("n"))
              .where((F.col("kind") != 1) | (F.col("n") >= min_count))
              .checkpoint(eager=True))
    words = counts.where(F.col("kind") == 0).select(F.col("w1").alias("w"), F.col("n").alias("c"))
    pairs = counts.where(F.col("kind") == 1).select(
        "w1", "w2", F.col("n").alias("cnt"))
    totals = counts.where(F.col("kind") >= 2).agg(
        F.sum(F.when(F.col("kind") == 2, F.col("n"))).alias("nw"),
        F.sum(F.when(F.col("kind") == 3, F.col("n"))).alias("nb")).first()
    a = words.select(F.col("w").alias("w1"), F.col("c").alias("ca"))
    b = words.select(F.col("w").alias("w2"), F.col("c").alias("cb"))
    nw, nb = F.lit(totals["nw"] or 0).cast("long"), F.lit(totals["nb"] or 0).cast("long")
    pab = F.col("cnt") / nb
    pa = F.col("ca") / nw
    pb = F.col("cb") / nw
    npmi = F.try_divide(-F.ln(pab / (pa * pb)), F.ln(pab))
    return (pairs.join(a, "w1").join(b, "w2")
            .select(bigram_text(F.col("w1"), F.col("w2")).alias("bigram"), "cnt",
                    npmi.alias("npmi")))


def npmi_scores(spark: SparkSession, data_dir: str, min_count: int = 500) -> DataFrame:
    return npmi_scores_of(articles(spark, data_dir), read_table(spark, data_dir, "stop_words"),
                          min_count)


def npmi_collocations_of(arts: DataFrame, stop_words: DataFrame, min_count: int = 500,
                         k: int = 39) -> DataFrame:
    """The ``k`` pairs with the highest NPMI, ties by bigram."""
    return top_k(npmi_scores_of(arts, stop_words, min_count),
                 [F.desc_nulls_last("npmi"), F.asc("bigram")], k)


def npmi_collocations(spark: SparkSession, data_dir: str, min_count: int = 500, k: int = 39
                      ) -> DataFrame:
    return npmi_collocations_of(articles(spark, data_dir),
                                read_table(spark, data_dir, "stop_words"), min_count, k)


def _npmi_sql(min_count: int) -> str:
    return f"""
{_SQL_ARTICLES}, tok AS (SELECT line_id, {_SQL_ALNUM} AS t FROM a),
tot AS (SELECT CAST(sum(len(t)) AS BIGINT) AS nw, CAST(sum(greatest(len(t) - 1, 0)) AS BIGINT) AS nb
        FROM tok),
ex AS (SELECT line_id, i, t[i] AS w FROM (SELECT line_id, t, unnest(range(1, len(t) + 1)) AS i
                                          FROM tok)),
kept AS (SELECT line_id, w, row_number() OVER (PARTITION BY line_id ORDER BY i) AS j FROM ex
         WHERE w NOT IN (SELECT word FROM stop_words)),
wc AS (SELECT w, count(*) AS c FROM kept GROUP BY w),
pc AS (SELECT x.w AS w1, y.w AS w2, count(*) AS cnt FROM kept x JOIN kept y
         ON x.line_id = y.line_id AND y.j = x.j + 1
       WHERE x.w <> '' AND y.w <> '' GROUP BY 1, 2 HAVING count(*) >= {min_count}),
sc AS (SELECT w1 || '_' || w2 AS bigram, cnt,
              -ln((cnt / nb) / ((ca.c / nw) * (cb.c / nw))) / ln(cnt / nb) AS npmi
       FROM pc JOIN wc ca ON ca.w = pc.w1 JOIN wc cb ON cb.w = pc.w2, tot)"""


NPMI_SCORES_SQL = f"WITH {_npmi_sql(500)} SELECT bigram, cnt, npmi FROM sc"
NPMI_COLLOCATIONS_SQL = (f"WITH {_npmi_sql(500)} SELECT bigram, cnt, npmi FROM sc "
                         "ORDER BY npmi DESC, bigram LIMIT 39")


def anagram_class_sizes(spark: SparkSession, data_dir: str, min_len: int = 3) -> DataFrame:
    """How many anagram classes have 1, 2, 3, ... distinct words (ASCII letter runs of at least
    ``min_len`` letters), with the word occurrences those classes hold."""
    counts = (word_counts_of(articles(spark, data_dir)).where(F.length("word") >= min_len)
              .withColumn("signature", anagram_signature(F.col("word"))))
    classes = counts.groupBy("signature").agg(F.count(F.lit(1)).alias("words"),
                                              F.sum("cnt").alias("_total"))
    return classes.groupBy("words").agg(F.count(F.lit(1)).alias("classes"),
                                        F.sum("_total").cast("long").alias("occurrences"))


ANAGRAM_CLASS_SIZES_SQL = f"""
WITH {_SQL_ARTICLES}, {_SQL_WORDS},
wc AS (SELECT word, count(*) AS cnt FROM words WHERE length(word) >= 3 GROUP BY word),
sg AS (SELECT array_to_string(list_sort(string_split(word, '')), '') AS signature, cnt FROM wc),
cl AS (SELECT signature, count(*) AS words, sum(cnt) AS total FROM sg GROUP BY signature)
SELECT words, count(*) AS classes, CAST(sum(total) AS BIGINT) AS occurrences FROM cl GROUP BY words
"""


# --- words by article --------------------------------------------------------------------------

def postings_of(arts: DataFrame) -> DataFrame:
    """(word, line_id, cnt): how often each word occurs in each article. An article is one row, so
    nearly all of the counting is done before the shuffle."""
    return (arts.select("line_id", F.explode(letter_words(F.col("text"))).alias("word"))
            .groupBy("word", "line_id").agg(F.count(F.lit(1)).alias("cnt")))


def inverted_index(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """For every word the articles that hold it, numbered by occurrences, then by line.

    The index is also written to ``out`` as tab-separated lines. They are sorted by word and place
    across all files, in the order of the file names. A word that every article holds is numbered
    and written by many tasks."""
    order = [F.desc("cnt"), F.asc("line_id")]
    index = stored(number_within_groups(postings_of(articles(spark, data_dir)), ["word"], order)
                   .select("word", "pos", "line_id", "cnt"), "inverted-index")
    (index.repartitionByRange("word", "pos").sortWithinPartitions("word", "pos")
     .select(F.concat_ws("\t", "word", "pos", "line_id", "cnt"))
     .write.mode("overwrite").text(out or output_dir(spark, "inverted-index-text")))
    return index


_SQL_POSTINGS = """
o AS (SELECT line_id, lower(unnest(regexp_extract_all(text, '[A-Za-z]+'))) AS word FROM a),
p AS (SELECT word, line_id, count(*) AS cnt FROM o GROUP BY word, line_id)"""

INVERTED_INDEX_SQL = f"""
WITH {_SQL_ARTICLES}, {_SQL_POSTINGS}
SELECT word, row_number() OVER (PARTITION BY word ORDER BY cnt DESC, line_id) AS pos, line_id, cnt
FROM p
"""


def article_keywords_of(arts: DataFrame, k: int = 10, common: int = 10_000) -> DataFrame:
    """(line_id, rank, word, score): the ``k`` words that best mark out each article, by occurrences
    times the logarithm of how rare the word is among articles; ties by word.

    Words in very many articles would make hot keys of a join. Those with more than one in
    ``common`` of all postings are fewer than ``common`` words, so their counts are broadcast;
    only the other words are joined by shuffling."""
    postings = stored(postings_of(arts), "postings")
    words = stored(postings.groupBy("word").agg(F.count(F.lit(1)).alias("_articles")), "words")
    limit = (words.agg(F.sum("_articles")).first()[0] or 0) / common
    often = F.broadcast(words.where(F.col("_articles") > limit))
    rest = postings.join(often, "word", "left_anti").join(
        words.where(F.col("_articles") <= limit), "word")
    both = postings.join(often, "word").union(rest)
    score = F.round(F.col("cnt") * F.ln(F.lit(arts.count()) / F.col("_articles")), 6)
    scored = both.select("line_id", "word", score.alias("score"))
    return top_n_per_group(scored, ["line_id"], [F.desc("score"), F.asc("word")], k).select(
        "line_id", "rank", "word", "score")


def article_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return article_keywords_of(articles(spark, data_dir), k)


ARTICLE_KEYWORDS_SQL = f"""
WITH {_SQL_ARTICLES}, {_SQL_POSTINGS},
d AS (SELECT word, count(*) AS articles FROM p GROUP BY word),
s AS (SELECT line_id, word, round(cnt * ln((SELECT count(*) FROM a) / articles), 6) AS score
      FROM p JOIN d USING (word)),
r AS (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY score DESC, word) AS rank FROM s)
SELECT line_id, CAST(rank AS INTEGER) AS rank, word, score FROM r WHERE rank <= 10
"""


# --- misspellings ------------------------------------------------------------------------------

#: Words up to this length meet through the words that remain when one letter is left out.
SHORT_WORD = 32


def _one_edit_keys(word) -> F.Column:
    """Keys of which any two words that are one edit apart share one. A longer word would have too
    many shortened forms; there, an edit leaves the first or the last half as it was."""
    size = F.length(word)
    shortened = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, size)))
    halves = F.flatten(F.transform(F.array(size - 1, size), lambda n: F.array(
        F.concat(F.lit("<"), F.substring(word, F.lit(1), F.floor((n - 1) / 2).cast("int"))),
        F.concat(F.lit(">"), F.right(word, F.floor((n - 1) / 2).cast("int"))))))
    none = F.array().cast("array<string>")
    return F.array_distinct(F.concat(F.when(size <= SHORT_WORD, F.array_append(shortened, word))
                                     .otherwise(none), F.when(size >= SHORT_WORD, halves).otherwise(none)))


@F.pandas_udf(BooleanType())
def _one_edit_apart(left: pd.Series, right: pd.Series) -> pd.Series:
    def apart(a: str, b: str) -> bool:
        i = len(commonprefix([a, b]))
        swapped = a[i:i + 2] == b[i:i + 2][::-1] and a[i + 2:] == b[i + 2:]
        return a != b and (swapped or a[i + 1:] in (b[i:], b[i + 1:]) or a[i:] == b[i + 1:])
    return pd.Series([apart(a, b) for a, b in zip(left, right)], dtype=bool)


def likely_misspellings_of(counts: DataFrame, ratio: int = 100, min_len: int = 3) -> DataFrame:
    """Words of ``counts`` (word, cnt) beside the most frequent word that is one edit away, where
    that is at least ``ratio`` times as frequent; ties go to the smaller word. An edit inserts,
    deletes or replaces a letter or swaps two neighbours. Few words are frequent enough to be a
    correction, so the side that words are compared with is short."""
    words = stored(counts.where(F.length("word") >= min_len), "word-counts")
    keyed = words.select("word", "cnt", F.explode(_one_edit_keys(F.col("word"))).alias("key"))
    frequent = keyed.where(F.col("cnt") >= ratio).toDF("correction", "correction_cnt", "key")
    pairs = (keyed.join(frequent, "key").where(F.col("correction_cnt") >= ratio * F.col("cnt"))
             .select("word", "cnt", "correction", "correction_cnt").distinct()
             .where(_one_edit_apart("word", "correction")))
    best = F.min(F.struct((-F.col("correction_cnt")).alias("_order"), "correction"))
    return (pairs.groupBy("word", "cnt").agg(best.alias("_best"))
            .select("word", "cnt", "_best.correction", (-F.col("_best._order")).alias("correction_cnt")))


def likely_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rare words of the corpus that look like slips of a far more frequent one."""
    return likely_misspellings_of(word_counts(spark, data_dir))


LIKELY_MISSPELLINGS_SQL = f"""
WITH {_SQL_ARTICLES}, {_SQL_WORDS},
c AS (SELECT word, count(*) AS cnt FROM words WHERE length(word) >= 3 GROUP BY word)
SELECT a.word, a.cnt, first(b.word ORDER BY b.cnt DESC, b.word) AS correction, max(b.cnt) AS correction_cnt
FROM c a JOIN c b ON b.cnt >= 100 * a.cnt AND abs(length(a.word) - length(b.word)) <= 1
                     AND damerau_levenshtein(a.word, b.word) = 1
GROUP BY a.word, a.cnt
"""
