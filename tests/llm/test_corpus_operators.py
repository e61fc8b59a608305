"""Corpus operators against brute force, round trips and held-out accuracy, on small invented rows."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import lzma
import os
import random
import time
import urllib.parse
import zlib

import numpy as np
import pytest

from gantry.llm import (
    components, cuckoo, decontamination, exact_dedup, hidden_markov, language_model, near_dedup, page_text, pieces, repeats, secret_scan, selection,
    sharding, toxicity,
)

DOCS = "doc_id long, text string, lang string, source string, keep_id long, text_key string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijkl", k=draw.randint(2, 7))) for _ in range(n))


def table(spark, texts, schema=DOCS):
    """Documents with columns whose names also occur in the operators' results."""
    return spark.createDataFrame([(i, t, None, None, -1, "x") for i, t in texts], schema)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


ODD = [(1, "Same Text"), (2, "same text"), (3, None), (4, ""), (5, "É"), (6, "é"), (None, "alone"), (7, "same text")]


def test_filter_finds_exactly_the_live_digests():
    index, live = cuckoo.DigestIndex(rows=1), set()
    draw = random.Random(1)
    for i in range(6000):
        digest = hashlib.sha256(str(draw.randrange(3000)).encode()).digest()
        if i % 3 == 2:
            assert index.delete(digest) == (digest in live)
            live.discard(digest)
        elif index.find(digest) < 0:
            assert digest not in live
            index.insert(digest)
            live.add(digest)
    assert index.live == len(live) and all(index.digests[index.find(d)] == d for d in live)


def test_exact_duplicates_of_odd_rows(spark):
    got = rows(exact_dedup.exact_duplicates(table(spark, ODD)))
    assert [got[i].keep_id for i in (1, 2, 7)] == [7, 7, 7] and got[1].group_size == 3 and got[7].kept and not got[1].kept
    assert got[3].keep_id == 4 and got[5].keep_id == 5 and got[6].keep_id == 6
    assert got[None].kept and got[None].keep_id is None
    assert got[2].text_sha256 == hashlib.sha256(b"same text").hexdigest()
    assert exact_dedup.exact_duplicates(table(spark, [])).count() == 0


def test_copies_equal_a_brute_force_grouping_for_ids_of_any_size(spark):
    draw = random.Random(7)
    texts = [(base + 2 * i + 1, f"text {draw.randrange(40)}") for base in (2**53, 2**62, -(2**60)) for i in range(60)] + [(None, "text 1"), (None, "text 99")]
    groups: dict[str, list[int]] = {}
    for doc_id, text in texts:
        groups.setdefault(text, []).append(doc_id)
    for r in exact_dedup.exact_duplicates(table(spark, texts).coalesce(1)).collect():
        group = next(g for text, g in groups.items() if hashlib.sha256(text.encode()).hexdigest() == r.text_sha256)
        keep = max((i for i in group if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(group), r.doc_id == keep) and r.doc_id in group


def test_index_forgets_removed_texts(spark):
    first = exact_dedup.update_index(exact_dedup.text_digests(table(spark, [(1, "a"), (2, "b"), (3, "b")])))
    then = exact_dedup.update_index(
        exact_dedup.text_digests(table(spark, [(9, "a")])), first, exact_dedup.text_digests(table(spark, [(0, "b")])))
    assert [(r.keep_id, r.group_size) for r in then.collect()] == [(9, 2)]


def test_repeated_passages_reach_their_full_length(spark):
    shared = words(1, 60)
    texts = [(i, f"{words(10 + i, 40 + i)} {shared} {words(50 + i, 30)}") for i in range(12)] + [(90, words(99, 300)), (91, None), (92, words(5, 20) * 2)]
    got = repeats.repeated_passages(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.start, r.end) for r in got) == [(i, 40 + i, 100 + i) for i in range(12)]
    assert repeats.repeated_passages(table(spark, [])).count() == 0


def test_repeated_passages_name_documents_of_any_id(spark):
    ids = [2**53 + 1, 2**62 + 1, 2**62 + 3, 5]
    texts = [(ids[i], f"{words(60 + i, 40)} {words(70 + i // 2, 60)} {words(80 + i, 40)}") for i in range(4)]
    filler = [(100 + i, words(200 + i, 300)) for i in range(20)]
    got = {r.doc_id: r.other_id for r in repeats.repeated_passages(table(spark, texts + filler)).collect()}
    assert got == {ids[0]: ids[1], ids[1]: ids[0], ids[2]: ids[3], ids[3]: ids[2]}


def test_passages_around_a_frequent_line_are_all_found(spark):
    line, size = words(1, 45), repeats.MIN_WORDS
    texts = []
    for i in range(1500):
        shared = i // 2 if i < 300 else 10_000 + i
        before, after = (8, 0) if i % 4 < 2 else (3, 3)
        texts.append((i, " ".join([words(20_000 + i, 12), words(40_000 + shared, before), line, words(60_000 + shared, after), words(80_000 + i, 12)])))
    seen: dict[tuple, set] = {}
    for i, text in texts:
        found = text.split()
        for at in range(len(found) - size + 1):
            seen.setdefault(tuple(found[at : at + size]), set()).add((i, at))
    expected = {place for places in seen.values() if len({i for i, _ in places}) > 1 for place in places}
    got = repeats.repeated_passages(table(spark, texts)).collect()
    assert {(r.doc_id, at) for r in got for at in range(r.start, r.end - size + 1)} == expected and len({i for i, _ in expected}) >= 300


def test_probability_jaccard_equals_its_definition():
    a = (np.array([1, 2, 3, 4], np.uint64), np.array([1.0, 2, 3, 1]))
    b = (np.array([2, 3, 4, 9], np.uint64), np.array([2.0, 1, 1, 5]))
    x, y = dict(zip(a[0].tolist(), a[1], strict=True)), dict(zip(b[0].tolist(), b[1], strict=True))
    expected = sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in {*x, *y}) for i in x.keys() & y.keys())
    assert near_dedup.probability_jaccard(a, b) == pytest.approx(expected)
    signed = near_dedup.signatures([a, b], 20000)
    assert (signed[0] == signed[1]).mean() == pytest.approx(expected, abs=0.02)


def test_near_duplicates_form_classes(spark):
    base = words(3, 200).split()
    near = [" ".join(base[:i * 20] + ["changed"] + base[i * 20 + 1 :]) for i in range(1, 9)]
    got = rows(near_dedup.near_duplicates(table(spark, [*enumerate(near), (20, words(4, 200)), (21, ""), (22, None), (23, "two words")])))
    assert {got[i].class_id for i in range(8)} == {0} and sum(got[i].kept for i in range(8)) == 1
    assert got[20].class_size == got[23].class_size == 1 and got[21].class_id == got[22].class_id == 21
    assert near_dedup.near_duplicates(table(spark, [])).count() == 0


def test_links_within_a_large_template_group_are_found(spark):
    # Made-up texts from one template: any two are just too different, but each has a partner that shares four of its nine changes.
    draw, template, pairs = random.Random(11), words(12, 600).split(), 1000
    places, texts = list(range(10, 590, 6)), []
    for pair in range(pairs):
        common = draw.sample(places, 4)
        for side in range(2):
            changed = list(template)
            for at in common:
                changed[at] = f"x{pair}y{at}"
            for at in draw.sample([p for p in places if p not in common], 5):
                changed[at] = f"x{pair}y{at}z{side}"
            texts.append((2 * pair + side, " ".join(changed)))
    memory = near_dedup.Kept(near_dedup.hash_word, 10**6)
    sets = [near_dedup.shingle_weights(text, memory) for _, text in texts]
    assert all(near_dedup.probability_jaccard(sets[2 * i], sets[2 * i + 1]) >= 0.82 for i in range(pairs))
    assert max(near_dedup.probability_jaccard(sets[0], other) for other in sets[2:]) < 0.8
    got = rows(near_dedup.near_duplicates(table(spark, texts)))
    found = sum(got[2 * i].class_id == got[2 * i + 1].class_id for i in range(pairs))
    assert found >= 0.99 * pairs, found


def test_links_between_texts_that_share_no_rare_words_are_found(spark):
    # Made-up texts: each lacks 15 words of one template, eight of them with its partner. What partners share, many others have too.
    draw, template, pairs = random.Random(5), words(13, 600).split(), 600
    places, texts = list(range(10, 590, 4)), []
    for pair in range(pairs):
        common = draw.sample(places, 8)
        for side in range(2):
            lost = {*common, *draw.sample([p for p in places if p not in common], 7)}
            texts.append((2 * pair + side, " ".join(word for at, word in enumerate(template) if at not in lost)))
    memory = near_dedup.Kept(near_dedup.hash_word, 10**6)
    sets = [near_dedup.shingle_weights(text, memory) for _, text in texts]
    linked = [i for i in range(pairs) if near_dedup.probability_jaccard(sets[2 * i], sets[2 * i + 1]) >= 0.81]
    got = rows(near_dedup.near_duplicates(table(spark, texts)))
    assert len(linked) > 200 and [i for i in linked if got[2 * i].class_id != got[2 * i + 1].class_id] == []
    assert len({row.class_id for row in got.values()}) > 500


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_contamination_counts_hit_words(spark):
    item, short = words(7, 20), "Tiny item"
    bench = spark.createDataFrame([(1, item), (2, short), (3, None), (10, item)], "item_id long, text string")
    part = " ".join(item.split()[3:17])
    texts = [(1, f"{words(8, 30)} {part.upper()}, {words(9, 30)}"), (2, "a tiny-ITEM here"), (3, " ".join(item.split()[:12])), (4, None)]
    got = rows(decontamination.contamination(table(spark, texts), bench))
    assert (got[1].n_words, got[1].n_hit, got[1].n_items, got[1].contaminated) == (74, 14, 2, True)
    assert got[1].items_sha256 == hashlib.sha256(b"1,10").hexdigest()
    assert (got[2].n_hit, got[2].n_items) == (2, 1) and got[3].n_hit == got[4].n_words == 0
    assert decontamination.contamination(table(spark, texts), bench.limit(0)).filter("n_hit > 0").count() == 0


def test_pieces_agree_with_the_library(spark):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = ["Hello  world\n\nfoo é\t中 ", "   ", "", "🙂🙂 ﬁ", "a" * 500, words(1, 300), "\n x\n", "x   "]
    got = rows(pieces.encode_documents(table(spark, [*enumerate(texts), (50, None)]), file))
    assert [list(got[i].ids) for i in range(len(texts))] == [model.encode(t) for t in texts]
    assert all(r.restored for r in got.values()) and got[50].n_tokens == 0
    back = rows(pieces.decode_documents(pieces.encode_documents(table(spark, [*enumerate(texts)]), file), file))
    assert [back[i].text for i in range(len(texts))] == texts


def test_unigram_path_has_the_highest_score():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -2.5, "▁a": -2.2, "ba": -1.0, "▁ab": -4.5}
    coder = pieces.PieceCoder(pieces.Vocabulary(("<unk>", *scores), (0.0, *scores.values()), (), frozenset({0}), 0, False))

    def best(text):
        return 0.0 if not text else max(s + best(text[len(p) :]) for p, s in scores.items() if text.startswith(p))

    for text in ("abab", "ba", "aabba"):
        assert sum(coder.v.scores[i] for i in coder.encode(text)) == pytest.approx(best("▁" + text))
    assert coder.decode(coder.encode("ab ba")) == "ab ba"


def test_secrets_in_layers_are_found():
    # The credentials are made up for this test.
    plain = 'password = "hunter2hunter"'
    packed = base64.b64encode(gzip.compress(plain.encode())).decode()
    for coded in (urllib.parse.quote(plain), packed, base64.b64encode(packed.encode()).decode(), "".join(f"\\u{ord(c):04x}" for c in plain)):
        text = f"see {coded} there"
        found, inner = secret_scan.find_secrets(text)
        assert not found and len(inner) == 1 and 4 <= inner[0][0] < inner[0][1] <= 4 + len(coded)
        assert "hunter2" not in secret_scan.redact(text)
    assert secret_scan.find_plain("token: token: abcdefgh ſecret=abcdefg") == []
    assert secret_scan.find_plain("AKIA" + "A" * 16 + " " + "0f" * 12) == [(0, 20, "access"), (21, 45, "hex")]


@pytest.mark.parametrize("head", ["%", "%41", "\\", "\\x41", "\\u0041"])
def test_unbroken_texts_take_time_in_proportion_to_their_length(head):
    # A made-up credential after megabytes without a space.
    text = head + "a-b.c" * 1_000_000 + " token=abcdefgh"
    started = time.process_time()
    assert secret_scan.find_plain(text) and secret_scan.find_secrets(text)[0] == [(len(text) - 14, len(text), "assign")]
    assert time.process_time() - started < 40


def test_secrets_in_wrapped_and_escaped_archives_are_found():
    # The credentials and the text around them are made up for this test.
    plain = f"{words(3, 60)} password=hunter2hunter {words(4, 60)}"
    for packed in (gzip.compress(plain.encode()), zlib.compress(plain.encode()), bz2.compress(plain.encode()), lzma.compress(plain.encode())):
        lines = base64.encodebytes(packed).decode()
        for coded in (lines, lines.replace("\n", "\r\n  "), lines.replace("\n", "\\n"), urllib.parse.quote(packed), urllib.parse.quote_plus(packed),
                      "".join(f"\\x{b:02x}" for b in packed), repr(packed)):
            _, inner = secret_scan.find_secrets(f"see data: {coded}\nRegards\n")
            assert [kind for _, _, kind in inner] == ["assign"], coded
    for at in range(40, 64):
        text = f"see\n{base64.encodebytes(('-' * at + ' password=hunter2hunter ' + '.' * 50).encode()).decode()}\nRegards"
        _, inner = secret_scan.find_secrets(text)
        assert len(inner) == 1 and "".join(text[inner[0][0] : inner[0][1]].split()) in text.replace("\n", "") and inner[0][1] - inner[0][0] <= 34


def test_secret_spans_of_odd_rows(spark):
    got = rows(secret_scan.secret_spans(table(spark, ODD)))
    assert len(got) == 8 and all(r.spans == "" and r.base_sha256 == hashlib.sha256(b"").hexdigest() for r in got.values())


def test_pages_keep_the_article_or_unique_runs(spark):
    page = '<nav>Menu</nav><div class="ad">Buy</div><article><h1>A &amp; B</h1><p>One\n two<script>x()</script></p><div class="comments">No</div></article><foo'
    loose = "<div>Welcome to our site read the latest news here today</div><p>Story {0} alpha{0}</p>"
    made = [(1, "http://a.org/1", page), (2, None, None), (3, None, "")] + [(i, f"http://b.org/{i}", loose.format(i)) for i in range(4, 8)]
    got = rows(page_text.page_texts(spark.createDataFrame(made, "page_id long, url string, html string")), "page_id")
    assert got[1].text == "A & B\nOne two" and got[2].text == got[3].text == ""
    assert all(got[i].text.endswith(f"{i} alpha{i}") and "latest" not in got[i].text for i in range(4, 8))


@pytest.mark.parametrize(("page", "text"), [
    ('<article><p class="notice">Ad <b>x</b><p>Text<p>More</article>', "Text More"),
    ('<p class="notice">Ad<article><p>Text</article>', "Text"),
    ('<article><div><p class="notice">Ad</div>Text</article>', "Text"),
    ('<article><ul><li class="ad">Ad<ul><li>Ad</ul>Ad<li>One<li class="ad">Ad</ul>Text</article>', "One Text"),
    ('<article><dl><dt class="ad">Ad<dd>One<dd class="ad"><div>Ad</div><dt>Two</dl></article>', "One Two"),
    ('<article><table><tr class="ad"><td>Ad<table><tr><td>Ad</table>Ad<tr><td class="ad">Ad<td>One<tbody class="ad"><tr><td>Ad</table>Text</article>', "One Text"),
    ('<article><hr class="menu">Text<div class="ad"><div>Ad</div>Ad</div>More<nav><ul><li>Ad</nav>End</article>', "Text More End"),
])
def test_left_out_elements_end_without_end_tags(page, text):
    assert " ".join(page_text.split_blocks(page)[0]) == text


@pytest.mark.parametrize("part", [
    '<h2 id="related-work">Kept</h2>', '<h2 id="share-of-votes">Kept</h2>', '<section id="social-policy"><p>Kept</section>',
    '<p data-id="nav-1">Kept</p>', '<p title="class=ad">Kept</p>', '<div class="loading shadow">Kept</div>',
])
def test_names_made_from_titles_leave_the_text(part):
    assert " ".join(page_text.split_blocks(f"<article><p>One{part}<p>Two</article>")[0]) == "One Kept Two"


def test_doubtful_parts_of_articles_go_if_the_host_repeats_them(spark):
    part = '<article><p>Story {0} {1}</p><section id="share-box">{2}</section><p>End {0}</p></article>'
    shared = "Tell all your friends about this page and win a prize"
    made = [(i, "http://c.org/x", part.format(i, words(i, 30), shared)) for i in range(5)]
    made += [(i, "http://c.org/y", part.format(i, words(i, 30), words(-i, 20))) for i in range(5, 8)]
    # Copies of one page, and the only page of another host.
    made += [(i, "http://c.org/z", part.format(8, words(8, 30), words(-8, 20))) for i in range(8, 11)]
    made.append((11, "http://d.org/", part.format(11, words(11, 30), shared)))
    got = rows(page_text.page_texts(spark.createDataFrame(made, "page_id long, url string, html string")), "page_id")
    for i in range(12):
        n = min(i, 8) if i < 11 else i
        middle = [] if i < 5 else [shared if i == 11 else words(-n, 20)]
        assert got[i].text.split("\n") == [f"Story {n} {words(n, 30)}", *middle, f"End {n}"]


def test_toxicity_on_held_out_texts():
    # Invented texts; two invented words mark the toxic ones.
    draw = random.Random(2)
    labels = [int(draw.random() < 0.3) for _ in range(900)]
    texts = [words(i, 40) + (draw.choice([" grumpf", " Blark!"]) + " " + words(-i, 5) if y else "") for i, y in enumerate(labels)]
    import pandas as pd

    model = toxicity.train(texts[:700], labels[:700], ["en"] * 700)
    scores = next(toxicity.score_texts(model, iter([pd.Series([*texts[700:], "", None])])))
    right = [(s >= 0.7) == bool(y) for s, y in zip(scores, labels[700:], strict=False)]
    assert np.mean(right) > 0.97 and scores.between(0, 1).all() and scores.iloc[-1] < 0.7
    assert (next(toxicity.score_texts(toxicity.train([], [], []), iter([pd.Series(["x"])]))) < 0.7).all()


def test_forward_recursion_sums_over_all_paths():
    model = hidden_markov.random_model(3, np.array([5.0, 1, 2, 2]))
    text = np.array([0, 3, 1, 1, 2], np.int16)
    total = 0.0
    for path in np.ndindex(*[3] * len(text)):
        p = model.start[path[0]] * model.emission[text[0], path[0]]
        for a, b, c in zip(path, path[1:], text[1:], strict=False):
            p *= model.moves[a, b] * model.emission[c, b]
        total += p
    assert hidden_markov.log_likelihoods(model, [text, text[:0]]) == pytest.approx([np.log10(total), 0])


def test_expected_counts_weigh_all_paths():
    model = hidden_markov.random_model(3, np.array([5.0, 1, 2, 2]))
    texts = [np.array(t, np.int16) for t in ([1], [0, 3, 1, 1, 2], [], [2, 2], [3, 0, 2, 0, 1])]
    expected, counts = hidden_markov.no_counts(3, 4), hidden_markov.no_counts(3, 4)
    for text in filter(len, texts):
        paths = list(np.ndindex(*[3] * len(text)))
        weights = np.array([model.start[p[0]] * np.prod(model.emission[text, p]) * np.prod(model.moves[p[:-1], p[1:]]) for p in paths])
        for path, share in zip(paths, weights / weights.sum(), strict=True):
            expected.start[path[0]] += share
            np.add.at(expected.emission, (text, path), share)
            np.add.at(expected.moves, (path[:-1], path[1:]), share)
    hidden_markov.add_expected(model, texts, counts)
    for part in ("start", "moves", "emission"):
        assert getattr(counts, part) == pytest.approx(getattr(expected, part))


def test_baum_welch_never_lowers_the_likelihood():
    draw = np.random.default_rng(3)
    texts = [draw.integers(0, 6, n).astype(np.int16) for n in (40, 7, 90)]
    model, before = hidden_markov.random_model(2, np.ones(6)), -np.inf
    for _ in range(6):
        counts = hidden_markov.no_counts(2, 6)
        hidden_markov.add_expected(model, texts, counts)
        assert counts.emission.sum() == pytest.approx(137)
        now = hidden_markov.log_likelihoods(model, texts).sum()
        assert now >= before - 0.05
        model, before = counts.model(), now


def test_log_probabilities_of_odd_rows(spark):
    got = rows(language_model.text_log_probabilities(table(spark, [*ODD, *((i, words(i % 5, 30)) for i in range(10, 60))]), passes=1))
    assert len(got) == 58 and got[3].n_tokens == 1 and got[3].base_score == got[4].base_score and all(np.isfinite(r.score) for r in got.values())
    assert language_model.text_log_probabilities(table(spark, []), passes=1).count() == 0


def test_log_probabilities_learn_from_every_training_document(spark):
    # Made-up texts. Which ids the training documents have makes no difference, as none of them is preferred.
    texts = [" ".join(f"{c}{(i * k) % 23}" for k, c in enumerate("abcdefgh", 1)) for i in range(2000)]
    ids = [i for i in range(6000) if zlib.crc32(str(i).encode()) % 7 != 2]
    scores = []
    for chosen in (ids[:2000], ids[2000:4000]):
        got = rows(language_model.text_log_probabilities(table(spark, list(zip(chosen, texts, strict=True)))))
        scores.append([got[i].score for i in chosen])
    assert np.allclose(*scores, rtol=1e-6)


def test_shards_are_gapless_and_stable(spark):
    docs = table(spark, [(i, str(i)) for i in range(900)] + [(None, None), (5, "5"), (5, "other")])
    got = sharding.assign_shards(docs, [1.0, 1.0, 2.0]).collect()
    for shard in range(3):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert {r.grown_shard for r in got if r.grown_shard != r.shard} == {3} and 350 < sum(r.shard == 2 for r in got) < 550
    assert {r.doc_id: r.grown_shard for r in got} == {r.doc_id: r.shard for r in sharding.assign_shards(docs, [1.0, 1.0, 2.0, 1.0]).collect()}


def test_selection_keeps_all_columns(spark):
    docs = table(spark, ODD)
    chosen = docs.filter("doc_id is null or doc_id = 2").select("doc_id")
    assert selection.keep(docs, chosen).count() == 2 and selection.drop(docs, chosen).count() == 6
    assert selection.keep(docs, chosen).columns == docs.columns
