"""Document operators against brute force on small built tables with odd rows."""

import os
import random
import zlib
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from trendlens.llm import boilerplate, contamination, fingerprints, language, packing, quality, similar_documents, token_counts
from trendlens.llm.pieces import tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"
WORDS = [f"w{i}" for i in range(400)]


def table(spark, rows):
    """Rows of (doc_id, text[, lang, source]) with a column whose name an operator uses itself."""
    return spark.createDataFrame([(r[0], r[1], *(r[2:] or ("en", "s")), len(r[1] or ""), "mine") for r in rows], DOCS)


def odd_rows():
    return [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (None, "no id here at all"), (5, "x " * 40_000), (6, "a<|endoftext|>b")]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def test_token_counts_and_packed_ids_equal_the_tokenizer(spark):
    library = Tokenizer.from_file(tokenizer_file())
    rows = odd_rows() + [(10, "it's  we'll\n\n 'quoted' 漢字 ١٢ naïve  end  ")]
    ids = {r[0]: [*library.encode(r[1] or "", add_special_tokens=False).ids, 1] for r in rows}
    docs = table(spark, rows)
    counted = token_counts.count_tokens(docs, limit=30).collect()
    assert len(counted) == len(rows)
    for r in counted:
        assert (r.n_tokens, r.over_limit) == (len(ids[r.doc_id]) - 1, len(ids[r.doc_id]) > 31)
    packed = packing.pack(docs).toPandas()
    assert packed["length"].sum() == sum(len(ids[r[0]]) for r in rows)
    for r in packed.itertuples():
        key = None if np.isnan(r.doc_id) else int(r.doc_id)
        piece = np.array(ids[key][r.start:r.start + r.length], "<u4")
        assert zlib.crc32(piece.tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids[key])
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == (sequence["length"].cumsum() - sequence["length"]).tolist()
        assert sequence["length"].sum() <= packing.SEQUENCE


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    bins, offsets = packing.first_fit_decreasing(np.array([3, 7, 5, 4, 1]), 10)
    assert bins.tolist() == [0, 0, 1, 1, 1] and offsets.tolist() == [7, 0, 0, 5, 9]


def brute_groups(rows):
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * len(sets[i] | sets[j]):
                group = [group[i] if g == group[j] else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    return {r[0]: (len(s), least[g]) for r, s, g in zip(rows, sets, group)}


def test_similar_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    rows = [(1, None), (2, ""), (3, "one two"), (4, "ONE  two"), (5, "one")]
    base, crowded = prose(rng, 60), prose(rng, 120)
    for i in range(60):
        # Copies with one to ten replaced words lie on both sides of the threshold.
        words = (base if i % 3 else crowded).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        rows.append((100 + i, " ".join(words)))
    rows += [(200 + i, prose(rng, rng.randint(4, 12))) for i in range(20)] + [(300 + i, base + " " + prose(rng, 90)) for i in range(20)]
    rows += [(400 + i, " ".join(WORDS[i:i + 40])) for i in range(30)]
    expected = brute_groups(rows)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.similar_groups(table(spark, rows)).collect()}
    assert got == expected
    kept = similar_documents.keep_one_of_each_group(table(spark, rows))
    assert {r.doc_id for r in kept.collect()} == {least for _, least in expected.values()}
    assert kept.columns == table(spark, rows).columns


def test_large_families_equal_all_pairs(spark, monkeypatch):
    """Blocks of a few sets, groups of copies across them, and copies of copies that lose touch with the first."""
    monkeypatch.setattr(similar_documents, "BLOCK_NODES", 5)
    monkeypatch.setattr(similar_documents, "MANY", 2)
    rng = random.Random(11)
    rows = []
    for start in (0, 1000, 2000):
        words = prose(rng, 70).split()
        for i in range(45):
            rows.append((start + i, " ".join(words)))
            words[rng.randrange(len(words))] = rng.choice(WORDS)
            if start == 1000:
                words[:] = rows[-1 - i][1].split() if i % 3 else words
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.similar_groups(table(spark, rows)).collect()}
    assert got == brute_groups(rows)


def test_pages_with_common_parts_form_no_family(spark, tmp_path):
    rng = random.Random(3)
    frame = [prose(rng, 35) for _ in range(8)]
    rows = [(i, " ".join(f"{part} {' '.join(f'u{rng.random()}' for _ in range(11))}" for part in frame)) for i in range(150)]
    docs = table(spark, rows).select("doc_id", "text")
    sets = similar_documents.shingle_sets(docs)
    nodes = sets.selectExpr("node", "n_shingles", "sketch", "doc_id first_id")
    shared = similar_documents.shared_signatures(docs)
    assert shared.where("many").count() > 0
    assert similar_documents.candidate_edges(docs, shared, nodes, str(tmp_path)).count() == 0


def test_odd_rows_have_groups(spark):
    found = similar_documents.similar_groups(table(spark, odd_rows())).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (4, 4), (5, 5), (6, 6)]
    assert similar_documents.similar_groups(table(spark, [])).count() == 0


def test_widespread_lines_stay_in_one_document(spark):
    rows = [(i, f"own {i}\n shared line\nlocal", "en", f"s{i}") for i in range(12)]
    rows += [(20 + i, "near\nfew", "en", f"s{i % 9}") for i in range(30)] + [(90, None, "en", None), (None, "shared line", "en", "s")]
    got = {r.doc_id: r for r in boilerplate.remove_widespread_lines(table(spark, rows)).collect()}
    assert got[0].text == "own 0\n shared line\nlocal" and got[0].removed_lines == 0
    assert all(got[i].text == f"own {i}" and got[i].removed_lines == 2 for i in range(1, 12))
    assert got[25].text == "near\nfew" and got[90].text is None and got[None].text == "shared line" and got[0].score == "mine"


def test_lines_of_long_texts_and_clashing_columns(spark):
    rows = [(i, f"only {i}\n" * 3000 + "everywhere", f"s{i}", i, "k") for i in range(11)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _id int, keys string")
    got = {r.doc_id: r for r in boilerplate.remove_widespread_lines(docs).collect()}
    assert got[0].text == rows[0][1] and all(got[i].text == rows[i][1].removesuffix("\neverywhere") for i in range(1, 11))
    assert all((r._id, r["keys"], r.removed_lines) == (i, "k", int(i > 0)) for i, r in got.items())


def test_contamination_tolerates_replaced_words(spark):
    rng = random.Random(5)
    item = prose(rng, 30).split()
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    rows = odd_rows() + [(20, prose(rng, 50) + " " + " ".join(item).upper()), (21, prose(rng, 9) + " " + " ".join(changed)), (22, prose(rng, 500)),
                         (23, "too short"), (24, " ".join(item[:8]))]
    found = {r.doc_id: r for r in contamination.find_contamination(table(spark, rows), benchmark).collect()}
    assert set(found) == {20, 21, 23} and found[23].item_id == 9 and (found[20].item_id, found[20].at_word, found[20].matched_words) == (7, 50, 30)
    left = contamination.drop_contaminated(table(spark, rows), benchmark)
    assert left.count() == len(rows) - 3
    # An item of one word, given twice, removes no text that merely mentions it.
    short = spark.createDataFrame([(1, "Paris"), (1, "Paris")], "item_id long, text string")
    towns = table(spark, [(1, "we saw paris in spring"), (2, " paris\n"), (None, "paris")])
    assert sorted(r.doc_id or 0 for r in contamination.drop_contaminated(towns, short).collect()) == [0, 1]


def overlaps(item, patterns):
    """For each pattern, whether ``item`` is found in a text that keeps its words where the pattern is true."""
    texts = [" ".join(w if keep else "other" for w, keep in zip(item, p)) for p in patterns]
    found = {r for r, *_ in contamination.BenchmarkIndex([1], [" ".join(item)]).search(pa.array(texts, pa.large_string()))}
    return [i in found for i in range(len(texts))]


def test_contamination_finds_every_placement_of_replaced_words():
    for size in range(1, 23):
        patterns = [[i not in replaced for i in range(size)] for k in range(size // 5 + 1) for replaced in combinations(range(size), k)]
        assert all(overlaps(WORDS[:size], patterns)), size
        assert not any(overlaps(WORDS[:size], [[i > size // 5 for i in range(size)]])) or size > 15


def test_contamination_finds_every_passage_of_a_long_item():
    rng = random.Random(8)
    patterns = [[rng.random() < 0.7 for _ in range(40)] for _ in range(600)]

    def passage(p):
        total = [0, *accumulate(1 if keep else -2 for keep in p)]
        _, end, start = max((total[e] - total[s], -e, -s) for e in range(41) for s in range(e + 1))
        return sum(p[-start:-end]) >= 13 or sum(p) >= 32

    expected = [passage(p) for p in patterns]
    assert overlaps(WORDS[:40], patterns) == expected and 50 < sum(expected) < 550


def test_language_and_quality_of_held_out_rows(spark):
    rng = random.Random(6)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(rng.randint(5, 60)))
    rows = [(i, make(["the", "ing", "er"]) if i % 2 else make(["ção", "que", "os"]), "en" if i % 2 else "pt", "s") for i in range(200)]
    docs = table(spark, rows + [(900, "12 ... 34", "en", "s"), (901, None, "en", "s")])
    got = {r.doc_id: r for r in language.predict_language(docs, language.fit_language(docs.where("doc_id < 100"))).collect()}
    assert np.mean([got[i].lang_pred == rows[i][2] for i in range(100, 200)]) > 0.98
    assert got[900].lang_pred == got[901].lang_pred == "und" and all(0 <= r.score <= 1 for r in got.values())
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality long")
    scored = {r.doc_id: r for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert np.mean([scored[i].predicted == i % 2 for i in range(100, 200)]) > 0.95 and len(scored) == 202
    unlabelled = quality.score_quality(docs, quality.fit_quality(docs, labels.limit(0)))
    assert {r.score for r in unlabelled.collect()} == {0.5}


def test_fingerprints_estimate_weighted_similarity(spark):
    rng = random.Random(7)
    rows = []
    for i in range(80):
        words = prose(rng, 80).split()
        rows.append((i, " ".join(words), " ".join(words[:40] + prose(rng, 40).split())))
    rows += [(900, None, ""), (901, "same", "same")]
    docs = spark.createDataFrame(rows, "doc_id long, one string, two string")
    made = fingerprints.fingerprint_texts(docs, "doc_id", {"one": "a", "two": "b"})
    found = {r.doc_id: r.likeness for r in made.withColumn("likeness", fingerprints.likeness("a", "b")).collect()}
    def exact(a, b):
        a, b = a.split(), b.split()
        return sum(min(a.count(w), b.count(w)) for w in {*a, *b}) / sum(max(a.count(w), b.count(w)) for w in {*a, *b})
    assert abs(np.mean([found[i] - exact(a, b) for i, a, b in rows[:80]])) < 0.03
    assert found[900] == found[901] == 1.0


def test_long_texts_with_large_vocabularies_are_not_alike(spark):
    text = lambda first: " ".join(f"v{i}" for i in range(first, first + 10_000))
    docs = spark.createDataFrame([(1, text(0), text(10_000)), (2, text(0), text(5_000))], "doc_id long, one string, two string")
    made = fingerprints.fingerprint_texts(docs, "doc_id", {"one": "a", "two": "b"})
    found = {r.doc_id: r.likeness for r in made.withColumn("likeness", fingerprints.likeness("a", "b")).collect()}
    assert found[1] < 0.05 and abs(found[2] - 1 / 3) < 0.15


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_empty_tables(spark):
    docs = table(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (token_counts.count_tokens(docs), packing.pack(docs), boilerplate.remove_widespread_lines(docs),
                  contamination.find_contamination(docs, benchmark), language.predict_language(docs, language.fit_language(docs)),
                  fingerprints.fingerprint_texts(docs, "doc_id", {"text": "f"})):
        assert found.count() == 0


def test_outer_blanks_leave_fingerprints_alone(spark):
    rows = [(1, "a b c", "a b c\n"), (2, "", " \t\n"), (3, None, "a"), (3, None, "a"), (4, "x y", "x y y"), (None, "b", "b")]
    got = fingerprints.fingerprint_texts(spark.createDataFrame(rows, "doc_id long, text string, other string"), "doc_id", {"text": "one", "other": "two"})
    alone = fingerprints.fingerprint_texts(spark.createDataFrame(rows, "doc_id long, text string, other string"), "doc_id", {"other": "two"})
    found = sorted((r.doc_id or 0, r.one == r.two, r.like) for r in got.withColumn("like", fingerprints.likeness("one", "two")).collect())
    assert [f[:2] for f in found] == [(0, True), (1, True), (2, True), (3, False), (3, False), (4, False)]
    assert found[3][2] == 0 and 0.3 < found[5][2] < 1
    assert sorted((r.doc_id or 0, r.two) for r in got.collect()) == sorted((r.doc_id or 0, r.two) for r in alone.collect())
