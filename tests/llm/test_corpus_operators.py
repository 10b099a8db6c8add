"""Corpus operators against brute force, on small rows made up for the tests: null, empty, repeated and long texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablekit.llm import (bpe, centroids, decontamination, fill_middle, jaccard_join, near_duplicates, private_data, quality,
                          queries, repeated_bytes, repeated_lines, toxicity, url_filter)

WORD = r"[^\x20\x09-\x0D]+"
ODD = [None, "", " \n\t ", "one", "zé 😀 x", "a b c\n" * 3, "long " * 30_000, "#$% | <x>"]


def made_up(seed: int, n: int, words: int = 60) -> list[str]:
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choice("abdeéiklmnorst") for _ in range(pick.randint(2, 7))) for _ in range(400)]
    return [" ".join(pick.choice(vocabulary) + ("\n" if i % 9 == 8 else "") for i in range(words)) for _ in range(n)]


def frame(spark, texts, **more):
    names = ", ".join(f"{k} string" for k in more)
    return spark.createDataFrame([(i, t, *more.values()) for i, t in enumerate(texts)],
                                 "doc_id long, text string" + (", " + names if more else ""))


@pytest.fixture()
def store(spark):
    return lambda df: queries.stored(spark, df, "tests")


def test_private_data_matches_plain_patterns(spark):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    pick = random.Random(1)
    texts = ODD + ["".join(pick.choice("aB1.@+- ()5é09😀_%") for _ in range(60)) for _ in range(500)]
    for row in private_data.find_strict(frame(spark, texts)).collect():
        for kind, pattern in plain.items():
            found = [m.span() for m in re.finditer(pattern, row["text"] or "")
                     if kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m.group().split("."))
                     or kind == "phone" and 9 <= len(re.sub("[^0-9]", "", m.group())) <= 15]
            assert [(s["start"], s["end"]) for s in row["strict"] if s["kind"] == kind] == found


def test_card_numbers_pass_luhn_and_texts_are_redacted(spark):
    # Made-up numbers; the first has a valid check digit.
    df = private_data.find_strict(frame(spark, ["pay 4111 1111 1111 1111 now", "pay 4111 1111 1111 1112 now"]))
    got = [r["text"] for r in private_data.redact(df, spans="strict").orderBy("doc_id").collect()]
    assert got == ["pay [card] now", "pay 4111 1111 1111 1112 now"]


def test_private_data_without_candidates_adds_nothing(spark):
    found = private_data.propose(private_data.find_strict(frame(spark, ODD)))
    chosen = private_data.select_spans(found, private_data.fit_selector(found))
    assert chosen.where(F.size("spans") > 0).count() == 0


def test_quality_measures(spark):
    texts = ODD + made_up(2, 20) + ["x y z " * 5 + "end"]
    for row in quality.measure(frame(spark, texts)).collect():
        words = re.findall(WORD, row["text"] or "")
        at = defaultdict(list)
        for i in range(len(words) - 2):
            at[tuple(words[i:i + 3])].append(i)
        covered = {i + k for found in at.values() if len(found) > 1 for i in found for k in range(3)}
        lines = [x for x in (row["text"] or "").split("\n") if re.search(WORD, x)]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_quality_thresholds_follow_the_group(spark):
    # A third of the made-up source "notes" uses symbols, so they are usual there and unusual in "news".
    texts = made_up(3, 60)
    rows = [(i, t + (" ##### $$$$$" * 8 if s == "notes" and i % 3 == 0 or i == 1 else ""), "en", s)
            for s in ("news", "notes") for i, t in enumerate(texts)]
    measured = quality.measure(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    judged = quality.judge(measured, quality.thresholds(measured, least=10))
    assert {(r["source"], r["doc_id"]) for r in judged.where("not usual").collect()} == {("news", 1)}


def test_url_rules(spark):
    urls = {"http://A.Example.net/en/x?q=/de/": ("example.net/en/", "allow"), "http://example.net/de/": ("net/", "block"),
            "https://badexample.com/de/1": (None, "allow"), "x://example.com/de/": ("example.com/de/", "block"),
            "http://spam.io/a": (None, "block"), "http://h.com/x.net/en/": (None, "allow"), "http://a.net": (None, "allow"),
            "no url": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    df = spark.createDataFrame([(u, "kept") for u in urls], "url string, extra string")
    got = {r["url"]: (r["rule"], r["verdict"]) for r in url_filter.filter_urls(df, queries.SITES, queries.SPAM).collect()}
    assert got == urls


def test_bpe_round_trip_and_library_ids(spark):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    definition = queries.tokenizer_definition()
    library = tokenizers.Tokenizer.from_str(definition)
    pick = random.Random(4)
    texts = ODD + ["a<|endoftext|> b", "à  b\u00a0 c"] + ["".join(pick.choice(" \n\t\r\x0b\x85\u2003ab1!é😀's\u00a0à") for _ in range(40))
                                                       for _ in range(300)]
    for row in bpe.decode(bpe.encode(frame(spark, texts), definition), definition).collect():
        assert row["token_ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")


def test_bpe_remembers_few_fragments_even_of_one_long_text():
    pytest.importorskip("tiktoken")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    text = " ".join(f"w{i}" for i in range(500)) + "  " + "long" * 100 + " end"
    small, usual = (bpe.Encoder(queries.tokenizer_definition(), n) for n in (20, 300_000))
    assert small.encode(text) == usual.encode(text)
    assert len(small.known) <= 20 and len(usual.known) == 500 and b"end" in usual.known


def groups_of_all_pairs(texts: list) -> dict:
    """Per text its number of runs of five words, and the first text of its group at 80 %, by comparing all pairs."""
    runs = []
    for t in texts:
        w = re.findall(WORD, (t or "").lower())
        runs.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(runs):
        for j, b in enumerate(runs[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(runs[i]), group[i]) for i in range(len(texts))}


def test_near_duplicates_match_all_pairs(spark, store):
    pick = random.Random(5)
    texts = list(ODD)
    for base in made_up(6, 12, 80):
        words = base.split()
        for edits in (0, 0, 1, 2, 6):
            changed = list(words)
            for _ in range(edits):
                changed[pick.randrange(80)] = "new"
            texts.append(" ".join(changed))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
           near_duplicates.near_duplicates(frame(spark, texts, id="x", keys="y"), store).collect()}
    assert got == groups_of_all_pairs(texts)


def test_few_links_in_a_large_group_of_edited_copies_are_found(spark, store):
    # Made-up copies of one text, each edited in three places: most pairs are just too different, a few are alike.
    pick = random.Random(15)
    words, texts = made_up(16, 1, 150)[0].split(), []
    for i in range(400):
        changed = list(words)
        for k in range(3):
            changed[pick.randrange(5, 145)] = f"new{i}x{k}"
        texts.append(" ".join(changed))
    want = groups_of_all_pairs(texts)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
           near_duplicates.near_duplicates(frame(spark, texts), store).collect()}
    assert 1 < len({g for _, g in want.values()}) < len(texts)
    assert got == want


def test_turns_of_leaders_end_when_they_link_few_texts(spark, store, monkeypatch):
    turns = []

    def one_link(*_):  # six turns in which one link among 400 texts is found, then none
        turns.append(len(turns))
        return spark.createDataFrame([(0, len(turns))] * (len(turns) < 7), "group_a long, group_b long")

    monkeypatch.setattr(near_duplicates, "confirm", one_link)
    buckets = spark.range(400).selectExpr("1L key", "id", "9L n_shingles")
    groups = spark.range(400).selectExpr("id", "id component")
    near_duplicates.join_leaders(buckets, groups, None, None, store, 5, 80)
    assert len(turns) == 2


def test_blocks_of_similar_texts_give_fewer_links_than_texts(spark):
    pairs = spark.range(60).selectExpr("1L key", "0L low", "1L high", "id", "id component")
    texts = spark.range(60).selectExpr("id", "if(id % 2 = 0, 'one made up text', 'quite another made up one') text")
    found = near_duplicates.compare_blocks(pairs, texts, 2, 80).collect()
    assert len(found) == 58
    assert {i % 2 for r in found for i in r if (r[0] - r[1]) % 2} == set()


def test_repeated_bytes_match_every_window(spark, store):
    shared = made_up(7, 1, 50)[0]
    texts = ODD[:6] + ["ab" * 150, "ab" * 60, "é" * 80, "x" + "é" * 70] + [f"{t}{shared}{t[:20]}" for t in made_up(8, 6, 20)]
    seen, want = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = [True] * 100
            seen.add(data[p:p + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), kept, hashlib.sha256(kept).hexdigest())
    got = repeated_bytes.remove_repeats(frame(spark, texts), store).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], bytes(r["kept"]), r["kept_sha256"]) for r in got} == want


def test_edits_in_a_long_copy_cost_few_rows(spark, store):
    text = " ".join(made_up(11, 1, 4000))
    words = text.split(" ")
    words[50::200] = ["edited"] * len(words[50::200])
    sizes = []

    def counted(df):
        kept = store(df)
        sizes.append(kept.count())
        return kept

    got = repeated_bytes.remove_repeats(frame(spark, [text, " ".join(words)]), counted).orderBy("doc_id").collect()
    assert got[0]["n_removed"] == 0 and got[1]["n_spans"] == len(words[50::200]) + 1
    assert max(sizes) < 100 * len(words[50::200])  # each edit lies in a hundred strings


def test_stored_steps_leave_no_shuffle_files(spark, store):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    folders = [str(d) for d in disk.localDirs()]
    shuffles = lambda: {f for d in folders for _, _, files in os.walk(d) for f in files if f.startswith("shuffle")}
    had = shuffles()
    stored = store(spark.range(1000).repartition(3, "id"))
    deadline = time.monotonic() + 20  # files go in the background
    while shuffles() - had and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffles() - had and spark.conf.get(name, None) == before
    assert stored.count() == 1000


def test_repeated_bytes_of_texts_that_share_an_id(spark, store):
    passage = "".join(made_up(8, 1, 40))
    rows = [(1, passage), (1, "short"), (1, "é" + passage + " more"), (2, passage), (2, passage), (3, "other"), (None, passage)]
    got = repeated_bytes.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), store).collect()
    size = len(passage.encode())
    found = sorted((r["doc_id"], r["n_bytes"], r["n_removed"]) for r in got)
    assert len(found) == 6 and found[0] == (1, 5, 0) and found[3:] == [(2, size, size)] * 2 + [(3, 5, 0)]
    # Of the two long texts with id 1, the one that comes second loses the passage.
    assert sorted(removed for _, _, removed in found[1:3]) == [0, size]


def test_repeated_lines_go_after_the_first_document(spark, store):
    texts = ["a\nb\nc\nd", "x\na\nb\n\nc\nd\ny", "a\nb", None, "", "q\na\nc\nb"]
    got = {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in
           repeated_lines.remove_repeated_lines(frame(spark, texts, covered="z"), store).collect()}
    assert got == {0: (texts[0], 0), 1: ("x\n\ny", 4), 2: ("a\nb", 0), 3: (None, 0), 4: ("", 0), 5: (texts[5], 0)}


def test_texts_of_one_or_two_lines_go_when_they_repeat(spark, store):
    texts = ["a b c", "d\ne", " a b c\n", "d\n\ne", "e\nd", "d", "a b c\nd\ne"]
    got = {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in
           repeated_lines.remove_repeated_lines(frame(spark, texts), store).collect()}
    assert got == {i: (t, 0) for i, t in enumerate(texts)} | {2: ("", 1), 3: ("", 2)}


def test_benchmark_items_are_found_inside_documents(spark):
    items = made_up(9, 40, 30)
    texts = made_up(10, 30, 200)
    held = {3: 5, 8: 39, 20: 0}
    for doc, item in held.items():
        texts[doc] = texts[doc][:300] + " " + items[item].upper() + " " + texts[doc][300:]
    bench = spark.createDataFrame([(i, t) for i, t in enumerate([*items, None, ""])], "item_id long, text string")
    got = decontamination.find_leaks(frame(spark, texts + ODD), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == set(held.items())
    assert decontamination.find_leaks(frame(spark, texts), bench.limit(0)).count() == 0


def test_benchmarks_of_many_items_are_read_whole(spark):
    items = made_up(13, 40_000, 12)
    held = {0: 7, 1: 39_999}
    texts = [f"{made_up(14 + doc, 1, 20)[0]} {items[item]}" for doc, item in held.items()]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontamination.find_leaks(frame(spark, texts), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == set(held.items())


def test_toxicity_learns_words_and_sees_through_disguise(spark):
    texts = made_up(11, 120)
    toxic = {i for i in range(120) if i % 4 == 0}
    texts = [t + (" you grobnak" if i in toxic else "") for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(120)] + [(500, None)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(frame(spark, texts), labels)
    new = ["what a gr0bn@k", "a calm day", None, "", "GROBNAKS all"]
    got = [r["score"] >= 0.7 for r in toxicity.score(frame(spark, new), lexicon).orderBy("doc_id").collect()]
    assert got == [True, False, False, False, True]
    seeds = toxicity.learn_lexicon(frame(spark, texts), labels.limit(0))
    got = [r["score"] > 0.5 for r in toxicity.score(frame(spark, ["you idiot", "the trash can"]), seeds).orderBy("doc_id").collect()]
    assert got == [True, False]


def drawn(seed: int, key: object) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]


@pytest.mark.parametrize("unit", ["character", "word"])
def test_fill_in_middle_cuts_where_drawn_and_restores_the_text(spark, unit):
    texts = ODD + made_up(11, 60) + ["holds <S> itself", "é" * 255 + "x", "ab " * 300, "<", "a <P"]
    df = frame(spark, texts, form="old").union(spark.createDataFrame([(None, "no id 😀", "old")], frame(spark, [], form="old").schema))
    got = fill_middle.fill_in_middle(df, unit=unit).withColumn("back", fill_middle.restored()).collect()
    assert len(got) == len(texts) + 1 and len({r["form"] for r in got}) == 3
    for row in got:
        text, (first, second, third, fourth) = row["text"] or "", drawn(1, row["doc_id"])
        starts = range(len(text)) if unit == "character" else [m.start() for m in re.finditer(WORD, text)]
        places = [0, *list(starts)[1:], len(text)] if starts else [0]
        a, b = sorted((places[first % (len(starts) + 1)], places[second % (len(starts) + 1)]))
        plain = not text or any(m in text for m in ("<P>", "<S>", "<M>")) or third % 100 >= 90
        form = "plain" if plain else "spm" if fourth % 100 < 20 else "psm"
        made = {"plain": text, "psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}",
                "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}[form]
        assert (row["n_units"], row["form"], row["output"], row["back"]) == (len(starts), form, made, text)
        assert (row["prefix_chars"], row["middle_chars"]) == ((None, None) if plain else (a, b - a))


def brute_clusters(vectors: dict[int, list[float]], k: int, rounds: int) -> dict[int, tuple[int, int]]:
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    centres = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres))
    for _ in range(rounds):
        members = defaultdict(list)
        for v in whole.values():
            members[near(v)[1]].append(v)
        centres = [[sum(x) // len(members[j]) for x in zip(*members[j])] if members[j] else c for j, c in enumerate(centres)]
    return {i: near(v) for i, v in whole.items()}


def test_centroids_match_brute_force_and_leave_out_unusable_vectors(spark, store):
    pick = random.Random(12)
    good = {i: [pick.gauss(i % 3, 0.4) for _ in range(5)] for i in range(80)}
    good |= {80: good[0], 81: good[0], 82: [0.0] * 5, 83: [-1e-9] * 5}
    bad = [None, [], [1.0] * 4, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("-inf")] * 5]
    rows = [*good.items(), *((100 + i, v) for i, v in enumerate(bad))]
    df = store(centroids.to_integers(spark.createDataFrame(rows, "id long, v array<double>"), "v", 5))
    found = centroids.fit(df, "id", "v", k=4, rounds=3)
    got = {r["id"]: (r["distance"], r["cluster"]) for r in centroids.assign(df, "id", "v", found).collect()}
    assert got == brute_clusters(good, 4, 3)


def test_centroids_of_few_huge_or_no_vectors(spark):
    df = centroids.to_integers(spark.createDataFrame([(1, [1e300, -1e300])], "id long, v array<double>"), "v", 2)
    assert centroids.fit(df, "id", "v", k=8) == [[centroids.LARGEST, -centroids.LARGEST]]
    empty = df.limit(0)
    assert centroids.fit(empty, "id", "v") == [] and centroids.assign(empty, "id", "v", []).count() == 0


def smallest_linked(texts: list[str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    """Every text's number of runs and the smallest number that links lead to, by comparing all pairs."""
    upper = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    sets = []
    for text in texts:
        words = re.findall(WORD, (text or "").translate(upper))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("size, percent, long_list", [(4, 85, 32), (4, 85, 3), (1, 60, 2)])
def test_similar_groups_match_all_pairs(spark, store, monkeypatch, size, percent, long_list):
    monkeypatch.setattr(jaccard_join, "LONG_LIST", long_list)  # short lists make families of small groups too
    pick = random.Random(13)
    texts = ODD + made_up(13, 30) + ["one", "ONE", "a b", "a b c"]
    for base in made_up(14, 3, words=90):
        for _ in range(45):  # copies with up to nine words changed: some are linked, some only through others
            words = base.split(" ")
            for _ in range(pick.randint(0, 9)):
                words[pick.randrange(len(words))] = f"new{pick.randrange(10_000)}"
            texts.append(" ".join(words[:pick.choice((90, 90, 80))]))
    found = jaccard_join.similar_groups(frame(spark, texts, n_shingles="x", id="y"), store, size, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == smallest_linked(texts, size, percent)


def test_only_texts_of_families_meet_leaders_in_few_lists(spark, store, monkeypatch):
    met, join_leaders = [], jaccard_join.join_leaders

    def watched(lists, groups, keys, texts, *rest):
        met.append([{r["id"] for r in df.select("id").collect()} for df in (lists, groups, texts)] + [lists.count()])
        return join_leaders(lists, groups, keys, texts, *rest)

    monkeypatch.setattr(jaccard_join, "join_leaders", watched)
    base = made_up(15, 1, words=90)[0]
    texts = [f"{base} new{i}" for i in range(40)] + [f"{t} {end}" for t in made_up(16, 5, words=60) for end in "ab"]
    found = jaccard_join.similar_groups(frame(spark, texts), store, 4, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == smallest_linked(texts, 4, 85)
    family = set(range(40))
    assert [m[:3] for m in met] == [[family] * 3] and met[0][3] <= 4 * len(family)


def test_similar_groups_of_empty_tables_and_rows_without_id(spark, store):
    schema = "doc_id long, text string"
    assert jaccard_join.similar_groups(spark.createDataFrame([], schema), store).count() == 0
    df = spark.createDataFrame([(None, "same few words"), (7, "same few words"), (None, "alone here"), (7, "same few words")], schema)
    got = sorted((str(r["doc_id"]), str(r["component_id"])) for r in jaccard_join.similar_groups(df, store).collect())
    assert got == [("7", "7"), ("7", "7"), ("None", "7"), ("None", "None")]


def test_repeated_lines_keep_columns_of_any_name(spark, store):
    text = "first line here\nsecond line here\nthird line here"
    df = frame(spark, [text, text, "other"], __covered="a", __id="b", n_removed_lines="c")
    got = repeated_lines.remove_repeated_lines(df, store).orderBy("doc_id").collect()
    assert [(r["text"], r["__covered"], r["__id"], r["n_removed_lines"]) for r in got] == [
        (text, "a", "b", 0), ("", "a", "b", 3), ("other", "a", "b", 0)]
