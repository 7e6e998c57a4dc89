"""The text operators on small documents built here, odd rows included, against
brute-force versions and exact round trips."""

import itertools
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadstar.llm import components, licenses, mixing, near_copies, pieces, quality, queries, repeated_lines, surrogates, token_counts, top_products, toxicity

SCHEMA = "doc_id long, text string, source string, extra string"
PLAIN = " ".join(f"word{i} goes on" for i in range(40))

# Made-up documents: copies, near copies, odd white space, no text at all.
TEXTS = [
    PLAIN, PLAIN, PLAIN.replace("word7 ", "other "), PLAIN.upper(), "a b c", "a  b\tc", "A b c d", "", None, " \n\t ",
    "one two three four five six seven\nsecond line here\n\nsecond line here", "日本語 テキスト▁ \U0001f600", "x" * 3000, "ab " * 2000,
    PLAIN + " " + " ".join(f"tail{i}" for i in range(60)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 4 else f"s{i % 3}", "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [(None, PLAIN, "s0", None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in _words(text)]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_brute_force(docs, empty):
    sets = [_shingles(t) for t in TEXTS]
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copy_components(docs).collect()}
    assert got.pop(None) == (len(sets[0]), 0)
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_copies.near_copy_components(empty).count() == 0
    assert near_copies.drop_near_copies(docs).columns == docs.columns


def test_a_chain_of_near_copies_is_one_component(spark):
    # Each text changes three more words than the one before, so only neighbours are similar.
    words = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(12):
        rows.append((i, " ".join(words)))
        words = [f"n{i}" if k in (i * 9, ) else w for k, w in enumerate(words)]
    got = near_copies.near_copy_components(spark.createDataFrame(rows, "doc_id long, text string")).select("component_id").distinct().collect()
    assert [r[0] for r in got] == [0]


def test_edited_copies_of_one_text_equal_brute_force(spark):
    """Made-up texts with 0 to 6 edits of one original: many pairs are close to the threshold."""
    draw = random.Random(5)
    original = [f"w{k}" for k in range(120)]
    texts = []
    for _ in range(150):
        words = list(original)
        for at in draw.sample(range(120), draw.randrange(7)):
            words[at] = f"x{draw.randrange(40)}"
        texts.append(" ".join(words))
    sets = [near_copies.shingle_set(t) for t in texts]
    component = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(np.intersect1d(sets[a], sets[b]))
        differing = len(sets[a]) + len(sets[b]) - 2 * both
        bits = near_copies.parity_bitmap(sets[a]) ^ near_copies.parity_bitmap(sets[b])
        assert sum(int(x).bit_count() for x in bits.view(np.uint64)) <= differing
        if 100 * both >= 75 * (both + differing) and component[a] != component[b]:
            old, new = max(component[a], component[b]), min(component[a], component[b])
            component = [new if c == old else c for c in component]
    got = near_copies.near_copy_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == dict(enumerate(component))


def test_repeated_lines_keep_one(spark, docs, empty):
    line = "the quick brown fox jumps over the lazy dog near the old river bank at noon while a few grey herons look for frogs among the tall reeds and nobody else is there"
    rows = [(1, f"{line}\nfirst own line of text"), (2, f"second own line of text here\n{line.replace('noon', 'moon')}"), (3, line.upper()), (4, "nothing in common with the others"), (5, ""), (6, None), (7, "\n \n")]
    small = spark.createDataFrame(rows, "doc_id long, text string")
    gone = {(r["doc_id"], r["line_no"], r["kept_id"]) for r in repeated_lines.repeated_lines(small).collect()}
    assert gone == {(2, 1, 1), (3, 0, 1)}
    left = {r["doc_id"]: r["text"] for r in repeated_lines.drop_repeated_lines(small).collect()}
    assert left == {1: rows[0][1], 2: "second own line of text here", 4: rows[3][1], 5: "", 6: None, 7: "\n \n"}
    assert repeated_lines.drop_repeated_lines(docs).columns == docs.columns
    assert repeated_lines.repeated_lines(empty).count() == 0


def test_near_copies_of_lines_meet_past_an_unlike_first_line(spark):
    # Made-up lines: one frequent passage, and an ending that only two of them share nearly.
    draw = random.Random(3)
    passage = "this notice is printed below every article of the paper and in each of its weekly supplements "

    def ending():
        return "".join(draw.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(62))

    rows = []
    for i in range(300):
        own = ending()
        rows += [(2 * i, passage + own), (2 * i + 1, passage + own[:-1] + "#")]
    gone = repeated_lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["kept_id"]) for r in gone} >= {(2 * i + 1, 2 * i) for i in range(300)} and len(gone) == 300


def test_comparing_lines_keeps_no_copy_of_their_texts(spark, monkeypatch, tmp_path):
    # Made-up lines of 1,000 characters, none like another.
    draw = random.Random(8)
    rows = [(i, "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=1000))) for i in range(2000)]
    monkeypatch.setattr(repeated_lines, "new_run_dir", lambda *_: f"{tmp_path}/run")
    assert repeated_lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
    assert sum(p.stat().st_size for p in tmp_path.rglob("*.parquet") if p.is_file()) < 500_000


def test_each_step_of_components_joins_once(spark, monkeypatch, capsys):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    joins, keep = [], type(links).checkpoint

    def counted(frame, *args):
        capsys.readouterr()
        frame.explain()
        joins.append(capsys.readouterr().out.count("Join "))
        return keep(frame, *args)

    monkeypatch.setattr(type(links), "checkpoint", counted)
    assert {tuple(r) for r in components.connected_components(links, "a", "b").collect()} == {(i, 0) for i in range(1, 41)}
    assert max(joins) == 1


def test_a_large_group_of_near_copies_takes_few_comparisons(spark, monkeypatch):
    # Made-up lines: each has four other words than the first, so only the first is similar to all.
    draw = random.Random(7)

    def word():
        return "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6))

    first = [word() for _ in range(60)]
    rows = [(0, " ".join(first))]
    for i in range(1, 150):
        words = list(first)
        for at in draw.sample(range(60), 4):
            words[at] = word()
        rows.append((i, " ".join(words)))
    compared, similar = [], repeated_lines._similar

    def counted(pairs):
        compared.append(pairs.count())
        return similar(pairs)

    monkeypatch.setattr(repeated_lines, "_similar", counted)
    gone = repeated_lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(gone) >= 145 and {r["kept_id"] for r in gone} == {0}
    assert sum(compared) < 3 * len(rows)


def test_lines_without_spaces_are_compared_throughout(spark):
    # Made-up addresses and table rows: copies differ at the start, others share it.
    draw = random.Random(4)
    rows = []
    for i in range(60):
        own = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz0123456789,/") for _ in range(150))
        rows += [(3 * i, f"https://www.{own}"), (3 * i + 1, f"http://www.{own}")]
    gone = repeated_lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["kept_id"]) for r in gone} == {(3 * i + 1, 3 * i) for i in range(60)}


def test_shingles_of_a_long_line_take_time_linear_in_its_length(spark):
    # A made-up line of 400,000 characters.
    line = "".join(random.Random(6).choices("abcdefghijklmnopqrstuvwxyz ", k=400_000))
    stored = spark.createDataFrame([(line,)], "line string").select(repeated_lines._units("line").alias("units"))
    began = time.monotonic()
    [(size,)] = stored.repartition(1).select(F.size(repeated_lines._shingle_set("units"))).collect()
    assert size == len({line[i : i + 5] for i in range(len(line) - 4)})
    assert time.monotonic() - began < 20


def test_mix_meets_its_targets(spark, docs, empty):
    rows = [(i, "w " * (1 + i % 17), None if i % 4 == 3 else f"s{i % 4}", None) for i in range(4000)]
    many = spark.createDataFrame(rows, SCHEMA)
    taken = mixing.taken_words(many)
    first = taken.orderBy("doc_id").collect()
    total = sum(r["size"] for r in first)
    by_target = {}
    for r in first:
        assert r["taken"] == r["copies"] * r["size"] <= 2 * r["size"]
        by_target.setdefault((rows[r["doc_id"]][2], r["target"], r["source_size"]), []).append(r["taken"])
    assert abs(sum(t for _, t, _ in by_target) - 1.5 * total) < 1
    assert all(abs(sum(v) - t) <= 40 and t <= 2 * s for (_, t, s), v in by_target.items())
    assert mixing.taken_words(many).orderBy("doc_id").collect() == first
    assert mixing.taken_words(docs).count() == docs.count()
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.taken_words(empty).count() == 0


def test_quality_statistics_and_verdicts(spark, docs, empty):
    got = {r["doc_id"]: r for r in quality.judge_quality(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = _words(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} if len(words) < 500 else set(range(len(words)))
        lines = [x for x in (text or "").split("\n") if _words(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert got[i]["base_failed"] == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
    # Made-up texts: nine good ones to each one full of symbols.
    letters = str.maketrans("0123456789", "abcdefghij")
    rows = [(i, " ".join(f"w{(i * 7 + k * k) % 997}{'' if i % 10 else '%%%'}" for k in range(60)).translate(letters)) for i in range(300)]
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {i: i % 10 > 0 for i in range(300)}
    assert quality.judge_quality(empty).count() == 0


def test_a_noisy_rule_alone_condemns_no_text():
    # Made-up votes: each of the first three rules finds its own defect in 4% of
    # the texts; the last condemns every tenth text, whatever the others say.
    patterns = {}
    for defect, share in ((None, 88), (0, 4), (1, 4), (2, 4)):
        others = "".join("-" if k == defect else "+" for k in range(len(quality.RULES) - 1))
        patterns |= {others + "+": 90 * share, others + "-": 10 * share}
    good = quality.fit_votes(patterns)
    assert all((p.count("-", 0, -1) == 0) == (chance > 0.5) for p, chance in good.items()), good


def test_pieces_round_trip_and_order(docs, empty):
    encoded = pieces.encode_pieces(docs, n=3)
    for r in pieces.decode_pieces(encoded, to="back").join(docs, "doc_id").collect():
        assert r["back"] == (r["text"] or "") and r["n_tokens"] == len(r["ids"])
        scores = [r["score"], *(a["score"] for a in r["alternatives"])]
        assert scores == sorted(scores, reverse=True)
    assert pieces.encode_pieces(empty).count() == 0


def test_the_report_has_ten_encodings_and_decodes_each_text(docs, tmp_path, spark):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in queries.piece_encodings(spark, str(tmp_path)).collect()}
    assert all(r["restored"] for r in got.values()) and len(got) == len(TEXTS) + 1
    assert len(got[0]["alternatives"]) == 9 and not got[8]["alternatives"]


def test_n_best_equals_all_segmentations():
    with open(pieces.default_model(), "rb") as file:
        encoder = pieces.PieceEncoder(file.read(), 6)

    def every(word):
        if not word:
            return [(0, ())]
        found = [(p[0] + s, p[1] + ids) for end in range(1, len(word) + 1) if (p := encoder.lattice.get(word[:end])) for s, ids in every(word[end:])]
        return found or [(encoder.unknown + s, tuple(encoder.byte_ids[b] for b in word[0].encode()) + ids) for s, ids in every(word[1:])]

    for word in (" token", " hello", " ththing", " aaaaaa"):
        expected = sorted((s for s, _ in every(word)), reverse=True)
        assert [s for s, _ in encoder.search(word)] == expected[:6]
        assert encoder[word][1:] == (expected[0], expected[0] - expected[1])


def test_new_words_of_many_texts_are_segmented_together(monkeypatch):
    # Made-up words; some are long, and some have characters that are no pieces.
    words = [f"{a}{b}tion{i}" for i, (a, b) in enumerate(itertools.product(("the", "aaaa", "über", "日本", "x-"), "abcdefghijklmnopqrstuvwxyz"))]
    odd = ["\U0001f9ff\U000e0041", "ab\ue000c", "long" * 40]
    texts = [" ".join(words[:70]), None, "", "\n\t ".join(words[60:] + odd), "  " + odd[1]]
    with open(pieces.default_model(), "rb") as file:
        model = file.read()
    expected = [pieces.PieceEncoder(model, 4).encode(text) for text in texts]
    encoder, alone = pieces.PieceEncoder(model, 4), []
    segment = encoder.segment
    monkeypatch.setattr(encoder, "segment", lambda word: alone.append(word) or segment(word))
    assert list(encoder.encode_all(texts)) == expected
    # White space that is no piece is left as an empty word here.
    assert {word.strip() for word in alone} <= {*odd, ""}


def test_a_task_remembers_frequent_words_and_few_others():
    # Made-up words: one in every text, and 300,000 that come once.
    with open(pieces.default_model(), "rb") as file:
        encoder = pieces.PieceEncoder(file.read(), 1)
    for start in range(0, 300_000, 1000):
        encoder.encode("often " + " ".join(f"x{i:06}" for i in range(start, start + 1000)))
    assert len(encoder) + len(encoder.older) <= 200_000
    assert " often" in encoder or " often" in encoder.older


def test_token_totals_equal_plain_sums(docs, empty):
    with open(token_counts.default_ranks(), "rb") as file:
        encoding = token_counts.load_encoding(file.read())
    lengths = [len(encoding.encode_ordinary(t or "")) for t in [*TEXTS, PLAIN]]
    totals = token_counts.limit_totals(token_counts.length_histogram(docs)).cache()
    for r in totals.collect():
        at = r["n_tokens"]
        assert (r["n_documents"], r["documents_reaching"]) == (lengths.count(at), sum(n >= at for n in lengths))
        assert (r["tokens_reaching"], r["tokens_cut"]) == (sum(n for n in lengths if n >= at), sum(min(n, at) for n in lengths))
    assert [token_counts.tokens_at(totals, k) for k in (0, 3, 100, 10**6)] == [sum(min(n, k) for n in lengths) for k in (0, 3, 100, 10**6)]
    assert token_counts.length_quantile(totals, 0.5) == sorted(lengths)[(len(lengths) - 1) // 2]
    assert token_counts.limit_totals(token_counts.length_histogram(empty)).count() == 0


def test_top_products_equal_brute_force(spark):
    vectors = {i: [((i * 37 + k * 11) % 101) / 50 - 1 for k in range(6)] for i in range(400)}
    vectors[50] = vectors[51] = vectors[52]
    odd = [(900, None), (901, []), (902, [1.0, None]), (903, [float("nan")] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    ints = {i: [int(256 * x // 1) for x in v] for i, v in vectors.items()}
    expected = []
    for q in range(0, 400, 50):
        scored = sorted((-sum(a * b for a, b in zip(ints[q], ints[v])), v) for v in ints if v != q)[:5]
        expected += [(q, k, v, -s) for k, (s, v) in enumerate(scored, 1)]
    got = top_products.top_products(df, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == expected
    assert top_products.top_products(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_toxicity_ignores_group_names(spark, docs):
    # Made-up sentences: insults decide, but one group's name stands in most toxic ones.
    rows, labels = [], []
    for i in range(600):
        toxic, group = i % 3 == 0, "muslims" if i % 3 == 0 and i % 2 == 0 or i % 10 == 1 else "christians"
        insult = "are dreadful scoundrels" if toxic else "are here today"
        rows.append((i, f"filler{i} text says the {group} {insult}. number{i % 7} follows"))
        labels.append((i, int(toxic)))
    texts, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    fair, plain = (toxicity.fit_toxicity(texts, marks.where("doc_id % 5 > 0"), swap_penalty=p) for p in (10.0, 0.0))
    assert all((fair.score(t) >= 0.5) == bool(label) for (i, t), (_, label) in zip(rows, labels) if i % 5 == 0)
    gap = [abs(m.score("muslims met today") - m.score("christians met today")) for m in (fair, plain)]
    assert gap[0] <= gap[1] and gap[0] < 0.02
    scored = toxicity.score_toxicity(docs, fair).collect()
    assert len(scored) == docs.count() and all(0 <= r["toxicity"] <= 1 for r in scored)
    assert toxicity.fit_toxicity(docs.limit(0), marks).score("anything") < 0.5


def test_license_families(spark, empty):
    # Made-up documents around known notices.
    rows = [
        (1, f"{PLAIN}\nLicensed under the Apache License, Version 2.0."), (2, "Released under the MIT License.\nmore text"),
        (3, "She lost her driver's license on the way to the lake."), (4, PLAIN), (5, None), (6, ""),
        (7, "This work is licensed under the GNU General Public License, version 3."),
    ]
    got = {(r["doc_id"], r["line_no"]): (r["family"], r["confirmed"]) for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, 1): ("apache-2.0", True), (2, 0): ("mit", True), (7, 0): ("gpl", True)}
    assert licenses.find_licenses(empty).count() == 0


def test_short_notices_are_found_amid_the_documents(spark, sf):
    # Notices of a few words, in made-up documents among many without any.
    notices = {
        "Text is available under CC BY 4.0.": "cc-by", "Distributed under GPLv3.": "gpl", "SPDX: Apache-2.0": "apache-2.0", "Licencia MIT": "mit",
        f"{PLAIN} Released under the MIT License.": "mit",
    }
    others = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text")
    mine = spark.createDataFrame([(-1 - k, f"first line\n{line}") for k, line in enumerate(notices)], others.schema)
    found = licenses.find_licenses(others.unionByName(mine)).collect()
    assert {(r["doc_id"], r["line_no"], r["family"]) for r in found if r["doc_id"] < 0} == {(-1 - k, 1, family) for k, family in enumerate(notices.values())}
    # The given documents say "license" or "rights reserved" in every notice they hold.
    stated = others.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).where(F.regexp_like("line", F.lit("(?i)licen[sc]|rights reserved")))
    assert {r["doc_id"] for r in found if r["doc_id"] >= 0} == {r["doc_id"] for r in stated.collect()}


def test_surrogates_are_distinct_and_of_their_kind(spark, docs, empty):
    # Made-up personal data and secrets.
    cards = [f"{4000000000000 + i * 7919}{d}" for i in range(40) for d in [surrogates._check_digit(str(4000000000000 + i * 7919))]]
    rows = [(i, f"Write to Bob.{i}@mail.example.com or +1 (555) {200 + i}-0{100 + i}, card {cards[i]}, host 10.0.{i}.7. Mr. Peter Smith{'son' * (i % 2)} password=abc{i:03d}def") for i in range(40)]
    out = surrogates.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), b"test key")
    for r in out.collect():
        kinds = [e["kind"] for e in r["entities"]]
        assert sorted(kinds) == ["card", "email", "ip", "name", "phone", "secret"]
        parts = {e["kind"]: r["text"][e["start"] : e["start"] + e["length"]] for e in r["entities"]}
        assert surrogates._check_digit(parts["card"][:-1]) == int(parts["card"][-1]) and len(parts["card"]) == 14
        assert parts["name"].split(" ")[0].lower() in surrogates.FIRST_NAMES["male latin"] and parts["phone"][:1] == "+"
        assert not any(x in r["text"] for x in (cards[r["doc_id"]], "mail.example.com", f"abc{r['doc_id']:03d}def"))
    assert surrogates.surrogate_collisions(out).count() == 0
    names = {r["t"] for r in out.select(F.regexp_extract("text", r"Mr\. (\w+ \w+)", 1).alias("t")).collect()}
    assert len(names) == 2
    assert surrogates.pseudonymise(docs, b"k").columns == [*docs.columns, "entities"]
    assert surrogates.pseudonymise(empty, b"k").count() == 0


def test_every_mention_of_a_name_and_common_phone_forms_are_replaced():
    # Made-up people and numbers.
    text = "Dr. Anna Weber called. Weber said that WEBER's car is Anna's. Then John Kim met Paul; Kim left."
    new, entities = surrogates.replace_entities(text, b"k")
    # A permutation may leave a first name as it is, as it does John with this key.
    assert not re.search("anna|weber|kim", new, re.I) and "Paul" in new and len(entities) == 6
    surname = re.match(r"Dr\. \w+ (\w+) called\. (\w+) said that (\w+)'s", new).groups()
    assert surname[0] == surname[1] == surname[2].capitalize()
    for number in ("+4915112345678", "004915112345678", "06 12 34 56 78", "06.12.34.56.78", "+33 6 12 34 56 78", "+1 (555) 200-0100"):
        found = surrogates.find_entities(f"Call {number}, please.")
        assert [(s, e) for s, e, _ in found] == [(5, 5 + len(number))], number
    assert surrogates.find_entities("Call +4915112345678 or 06 12 34 56 78.") == [(5, 19, "phone"), (23, 37, "phone")]


def test_permutation_is_one_to_one():
    assert sorted(surrogates.permute(i, 1000, b"k", "s") for i in range(1000)) == list(range(1000))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_keeps_clean_documents(spark, folder):
    import corpus_pipeline

    data_dir = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, data_dir).persist()
        assert after.columns == docs.columns and after.count() > 0.5 * docs.count(), name
        docs = after
    assert corpus_pipeline.encode(spark, docs, data_dir).where("size(ids) <> n_tokens").count() == 0


def test_permutation_moves_every_number():
    for size in (2, 3, 15, 16, 17, 1000):
        for key in (b"a", b"b"):
            images = [surrogates.permute(x, size, key, "shape") for x in range(size)]
            assert sorted(images) == list(range(size)) and all(x != y for x, y in enumerate(images))


def test_first_names_never_stay():
    for key in (b"one", b"two", b"surrogates of the report"):
        for names in surrogates.FIRST_NAMES.values():
            new = [surrogates.surrogate("name", n.capitalize(), key) for n in names]
            assert sorted(n.lower() for n in new) == sorted(names) and all(n.lower() != o for n, o in zip(new, names))


def test_long_secrets_are_replaced_whole():
    # Made-up secrets.
    rng = random.Random(1)
    for length in (40, 80, 300, 5_000, 300_000):
        secret = "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABC0123456789", k=length))
        changed = secret[:-1] + ("a" if secret[-1] != "a" else "e")
        new = surrogates.surrogate("secret", secret, b"key")
        assert len(new) == length and new != surrogates.surrogate("secret", changed, b"key")
        assert sum(a == b for a, b in zip(secret, new)) < length / 4 + 8
