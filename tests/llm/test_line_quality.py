"""Line rules and whole-text figures against plain Python."""

import re
from collections import Counter

from pyspark.sql import functions as F

from layerhouse.llm.line_quality import clean_lines

WORD = re.compile("[^\x20\x09-\x0d]+")


def _figures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = list(zip(*(words[k:] for k in range(5))))
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_figures_equal_a_plain_count(spark, data_root):
    texts = [r.text for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("text").collect()]
    texts += [None, "", "\n\n", " a\n a\na\n\n", "a b c d e a b c d e f", "x" * 3_000_000, "é ü ö", "a b c d e f g " * 3]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, quality string")
    got = {r.id: r.quality for r in clean_lines(table).collect()}
    for i, text in enumerate(texts):
        q = got[i]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed) == _figures(text), repr(text)[:99]
        assert not (q.kept and q.base_failed)


def test_bad_lines_go_and_good_ones_stay(spark):
    good = "This is a plain sentence with a few more words in it, and it ends properly."
    other = "Another sentence says something else entirely, so nothing here repeats at all."
    menu = "Home | News | Sport | Shop | Help"
    cases = {
        f"{good}\n{other}": (f"{good}\n{other}", True),
        f"{menu}\n{good}\n{other}": (f"{good}\n{other}", True),
        f"{good}\n{menu}\n\n{other}\nMore | Less": (f"{good}\n\n{other}", True),
        f"{other}\n{good}\nAll Rights Reserved.": (f"{other}\n{good}", True),
        f"{menu}\n{menu} | More | Even more | Yet more": ("", False),
        " ".join(f"word{i}***" for i in range(30)) + ".": ("", False),
    }
    table = spark.createDataFrame([(t,) for t in cases], "text string")
    got = {r.text: (r.quality.cleaned, r.quality.kept) for r in clean_lines(table).collect()}
    assert got == cases


def test_a_boilerplate_phrase_does_not_condemn_a_long_line(spark):
    text = "The council voted on Monday to publish its privacy policy in three languages, after readers had asked for it since the spring."
    table = spark.createDataFrame([(text,), (f"{text}\nRead our privacy policy.",)], "text string")
    assert [(r.quality.cleaned, r.quality.kept) for r in clean_lines(table).collect()] == [(text, True)] * 2


def test_labelled_documents_are_told_apart(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    judged = clean_lines(documents.join(labels.withColumnRenamed("quality", "label"), "doc_id"))
    share = {
        r.label: r.kept
        for r in judged.where("not quality.base_failed or label = 0")
        .groupBy("label")
        .agg(F.avg(F.col("quality.kept").cast("int")).alias("kept"))
        .collect()
    }
    assert share[1] > 0.995 and share[0] < 0.05


def test_an_empty_table(spark):
    assert clean_lines(spark.createDataFrame([], "text string")).collect() == []
