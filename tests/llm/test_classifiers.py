from texts import prose

from roadedits.llm import langmix, quality, rules


def test_language_shares(spark):
    words = {"aa": ["kalo", "milo", "kami", "loka"], "bb": ["tertus", "sutter", "ruster", "testur"]}
    line = lambda lang, k, n: " ".join(words[lang][(i * k) % 4] for i in range(n))
    docs = spark.createDataFrame([(k, line(lang, k, 50), lang) for k in range(1, 20) for lang in words], "doc_id long, text string, lang string")
    learned = langmix.learn(docs)
    mixed = spark.createDataFrame([(1, line("aa", 1, 30)), (2, line("aa", 1, 60) + " " + line("bb", 1, 20)), (3, "12 !"), (4, None)], "doc_id long, text string")
    got = {x.doc_id: x for x in langmix.predict(mixed, learned).collect()}
    assert (got[1].lang_pred, len(got[1].mixture)) == ("aa", 1)
    assert got[2].lang_pred == "aa" and len(got[2].mixture) == 2 and abs(got[2].score - 0.75) < 0.02
    assert [(got[k].lang_pred, got[k].score, got[k].mixture) for k in (3, 4)] == [("und", 0.0, [])] * 2


def test_languages_of_odd_rows(odd_docs, no_docs, odd_rows):
    got = langmix.predict(odd_docs, langmix.learn(odd_docs)).collect()
    assert len(got) == len(odd_rows) and all(0 <= x.score <= 1 for x in got)
    assert {x.doc_id for x in got if x.lang_pred == "und"} == {6, 7, 8, 13}
    assert {x.lang_pred for x in langmix.predict(odd_docs, langmix.learn(no_docs)).collect()} == {"und"}


def test_quality_on_held_out_rows(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    marks = labels.withColumnRenamed("quality", "label").where("label is not null")
    model = quality.fit(docs, marks.where(~quality.held_out(5, 0)))
    scored = quality.score(docs, model).join(marks.where(quality.held_out(5, 0)), "doc_id").collect()
    assert len(scored) > 40 and sum(x.predicted == x.label for x in scored) >= 0.95 * len(scored)


def test_quality_of_odd_rows(odd_docs, no_docs, odd_rows):
    labels = odd_docs.selectExpr("doc_id", "int(doc_id % 2) label")
    model = quality.fit(odd_docs, labels)
    assert quality.score(odd_docs, model).where("score between 0 and 1").count() == len(odd_rows)
    assert quality.keep_good(odd_docs, model, 0.0).exceptAll(odd_docs).count() == 0
    assert quality.score(odd_docs, quality.fit(no_docs, labels)).count() == len(odd_rows)


def test_rules_reject_what_is_unusual_for_its_source(spark):
    rows = [(k, prose(k, 80), "de", "a") for k in range(60)] + [(99, prose(99, 80).replace(" ", " ### "), "de", "a"),
            (100, prose(1, 12), None, None), (101, "a b c d e f g h " * 4, "de", "a"), (102, "one line of text\n" * 6 + prose(5, 80), "de", None)]
    got = {x.doc_id: x for x in rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(got[k].kept for k in range(60))
    assert "symbols" in got[99].failed and not got[99].kept
    assert got[100].base_failed and (got[101].n_repeat_words, got[101].base_failed) == (32, True)
    assert got[102].n_dup_lines == 5


def test_rules_on_odd_rows(odd_docs, no_docs, odd_rows):
    got = rules.judge(odd_docs).collect()
    assert len(got) == len(odd_rows) and {x.n_words for x in got if x.doc_id in (6, 7, 8)} == {0}
    assert rules.judge(no_docs).count() == 0


def test_limits_do_not_jump_when_a_source_grows(spark):
    def longest(documents):
        rows = [("de", "large", 400)] * 900 + [("de", "small", 900)] * documents
        measured = spark.createDataFrame(rows, "lang string, source string, word_chars long").selectExpr(
            "*", "100L as n_words", "false as base_failed", *[f"0L as {c}" for c in rules.COUNTS if c not in ("n_words", "word_chars")])
        return {x.source: x.max_word_length for x in rules.limits(measured).collect()}["small"]

    few, before, after, many = (longest(n) for n in (5, 49, 50, 800))
    assert few < before < after < many and after - before < 0.1
