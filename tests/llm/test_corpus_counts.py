import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
from texts import prose

from roadedits.llm import jobs
from roadedits.llm.collocations import BITS, _likely, collocations, longer, words
from roadedits.llm.lines import keep_lines, line_bitmaps


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def brute_collocations(rows, least, best):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        hidden = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if found[p[i:i + k]] == a}
        scored = []
        for p, a in frequent.items():
            if p not in hidden:
                score, _, l, r = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def test_collocations_equal_brute_force(spark, odd_rows):
    texts = [t for _, t in odd_rows] + [prose(k, 400) for k in range(80, 86)] + ["New York City, new york!\tNEW YORK city\nÉ new", "a a a a a a"]
    rows = [(t, ["de", "fr", None][k % 3]) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([(*row, 1, "x", 2) for row in rows], "text string, lang string, n int, phrase string, a int")
    for least, best in ((2, 10_000), (5, 7)):
        assert sorted(tuple(r) for r in collocations(docs, least=least, best=best).collect()) == brute_collocations(rows, least, best)
    assert collocations(docs.limit(0)).count() == 0


def test_rare_phrases_are_not_stored(spark):
    (relation,) = words(pa.array(["new york new york new york. old town"]), pa.array(["en"]))
    every = np.full(BITS // 8, 255, np.uint8)
    likely = _likely(spark.createDataFrame(pa.Table.from_batches([relation])), spark.sparkContext.broadcast(every), 3)
    (found,) = longer({name: relation[name][0] for name in relation.schema.names}, every, likely)
    assert found["phrase"].to_pylist() == [["new york"]]


def test_collocation_scores_are_exact_beyond_64_bits(spark):
    assert spark.sql("select (cast(9e12 as decimal(18,0)) * cast(99999999999999999 as decimal(19,0))) div (cast(9e12 as decimal(18,0)) * "
                     "cast(7 as decimal(18,0)))").first()[0] == 99999999999999999 // 7


def brute_lines(rows, documents, length):
    key = lambda line: lower(line).strip(" \t\n\v\f\r")
    seen = Counter(k for _, text in set(rows) for k in {key(line) for line in (text or "").split("\n")})
    out = []
    for i, text in rows:
        every = (text or "").split("\n")
        kept = [line for line in every if len(key(line)) < length or seen[key(line)] < documents]
        out.append((i, len(every), len(every) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def test_shared_lines_equal_brute_force(spark, odd_docs, no_docs, odd_rows):
    line = ["Subscribe NOW", "é Ähre", "", " \t", "x"]
    rows = odd_rows + [(100 + k, "\n".join([prose(k, 5), line[k % 5], line[k % 3].upper().replace("É", "é"), "\x0b" + line[k % 2] + " ", "end " * (k % 4)]))
                       for k in range(40)]
    docs = spark.createDataFrame([(*row, "a", 1) for row in rows], "doc_id long, text string, keep string, n_lines int")
    for documents, length in ((10, 1), (3, 2), (2, 0)):
        kept = keep_lines(docs, line_bitmaps(docs, documents, length))
        assert kept.columns == ["doc_id", "keep", "text", "n_lines", "n_dropped"]
        got = [(r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in kept.collect()]
        assert sorted(got, key=repr) == brute_lines(rows, documents, length)
    assert keep_lines(odd_docs, line_bitmaps(odd_docs)).count() == len(odd_rows) and line_bitmaps(no_docs).count() == 0


def test_bitmaps_can_keep_the_first_of_equal_lines(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc\nb"), (2, "b\nd"), (3, "e")], "doc_id long, text string")
    found = {r.doc_id: (r.n_lines, r.n_dropped, [tuple(run) for run in r.keep]) for r in line_bitmaps(docs, 2, keep_first=True).collect()}
    assert found == {1: (4, 1, [(0, 2)]), 2: (2, 1, [(1, 1)])}


def test_digests_of_what_stays(spark, tmp_path):
    rows = [(k, f"Terms apply\nText {k}") for k in range(12)] + [(50, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in jobs.shared_lines(spark, str(tmp_path)).collect()}
    assert got == {**{k: (2, 1, sha256(f"Text {k}".encode()).hexdigest()) for k in range(12)}, 50: (1, 0, sha256(b"").hexdigest())}
