"""Operators against brute force and exact round trips, on small made-up rows."""

from __future__ import annotations

import base64
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from aerolake.llm import language, ngram_join, pii, toxicity
from aerolake.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec

# Made-up texts that are awkward for tokenizers: white space, scripts, marks, long runs.
AWKWARD = ["", " ", "\n\n \t x", "it's  we'll 'S", "ab" * 4000, "a" * 3000, "  9 99²½ ٣", "naïve ß ñ 漢字 🙂🏽", "\x1c\x1f\x85a\xa0b", "###---###"]


@pytest.fixture(scope="module")
def codecs():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        content = f.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return BytePairCodec.from_file(content), known


@pytest.mark.parametrize("text", AWKWARD)
def test_bpe_matches_the_public_tokenizer(codecs, text):
    ours, known = codecs
    packed = ours.encode(text)
    assert np.frombuffer(packed, "<u4").tolist() == known.encode_ordinary(text)
    assert ours.decode(packed) == text.encode("utf-8")


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=60))
def test_bpe_round_trip(codecs, text):
    ours, known = codecs
    assert np.frombuffer(ours.encode(text), "<u4").tolist() == known.encode_ordinary(text)
    assert ours.decode(ours.encode(text)).decode("utf-8") == text


def test_merging_together_equals_merging_alone():
    # Made-up ranks in any order, so that a merge can open a pair that comes before the current one.
    rng = random.Random(8)
    pieces = {bytes([c]) for c in b"abc"} | {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(90)}
    ranks = dict(zip(sorted(pieces), rng.sample(range(2000), len(pieces))))
    codec = BytePairCodec(ranks)
    words = [w for w in (bytes(rng.choices(b"abc", k=rng.randint(2, 40))) for _ in range(3000)) if w not in ranks]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in codec.merge_together(words)] == list(map(codec.merge, words))


def test_pretokens_beyond_the_memory_are_not_kept(codecs):
    ours, known = codecs
    codec = BytePairCodec(ours.ranks)
    codec.room = 400
    texts = ["some unusualish wordings", "unusualish again", ""]
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in codec.encode_all(texts)] == [known.encode_ordinary(t) for t in texts]
    assert len(codec.known) <= 2


def test_bands_reach_the_target_recall():
    bands, rows = ngram_join.choose_bands(0.8, 0.99)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.99
    assert bands * rows <= ngram_join.MAX_HASHES


def test_links_equal_set_similarity():
    rng = random.Random(4)
    base = [f"w{i}" for i in range(80)]
    texts = [" ".join(base)] + [" ".join(rng.choice(["x", w]) if rng.random() < 0.02 else w for w in base) for _ in range(30)]
    texts += ["one two", "one two", "ONE, two!", "other words"]
    grams = []
    for t in texts:
        w = re.findall(r"\w+", t.lower())
        grams.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))})
    want = [[i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(grams)] for i, a in enumerate(grams)]
    assert ngram_join._linked(texts, 5, 0.8).tolist() == want


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    sizes, moves = np.array([3, 0, 1, 4]), rng.normal(size=(2, 2))
    scores = rng.normal(size=(8, 2))
    got, at = language.word_marginals(scores, sizes, moves), 0
    for n in sizes:
        total = np.zeros((n, 2))
        for path in range(2**n):
            y = [path >> i & 1 for i in range(n)]
            weight = np.exp(sum(scores[at + i, y[i]] for i in range(n)) + sum(moves[a, b] for a, b in zip(y, y[1:])))
            for i in range(n):
                total[i, y[i]] += weight
        if n:
            assert np.allclose(got[at : at + n], total / total.sum(1, keepdims=True))
        at += n


def test_language_switches_are_found():
    english = ["the cat sat on the mat with that hat", "this is the thing that we thought of"] * 10
    german = ["der hund und die katze schlafen nicht", "ich weiß nicht was ich machen soll"] * 10
    model = language.fit(english + german, ["en"] * 20 + ["de"] * 20, sequences=300)
    words = "the cat sat on that mat der hund und die katze schlafen".split()
    best = language.word_marginals(model.word_scores(words), np.array([12]), model.transitions).argmax(1)
    assert [model.languages[b] for b in best] == ["en"] * 6 + ["de"] * 6


def test_toxicity_learns_a_combination():
    # Made-up vocabulary: only "grunk" beside "people" is toxic.
    rng = random.Random(1)
    filler = [f"word{i}" for i in range(30)]
    texts, labels = [], []
    for _ in range(1200):
        grunk, people = rng.random() < 0.5, rng.random() < 0.5
        texts.append(" ".join(rng.sample(filler, 5) + ["grunk"] * grunk + ["people"] * people))
        labels.append(int(grunk and people))
    model = toxicity.fit(texts, labels)
    score = model.score(toxicity._WordRows(model).sums(["grunk people", "grunk word1", "people word2", "word3", "", None]))
    assert score[0] > 0.7 and (score[1:4] < 0.3).all() and score[4] == score[5]
    assert 0 < toxicity.fit(["a", "b"], [0, 0]).score(np.zeros((1, toxicity.FACTORS + 2)))[0] < 0.01
    assert toxicity.fit([], []).row_of.max() == 0


def test_disguised_identifiers_map_back_to_the_source():
    # Made-up addresses and numbers.
    for disguised, kind, plain in [
        ("jane.doe (at) example (dot) com", "email", "jane.doe@example.com"),
        ("jane at mail dot example dot com", "email", "jane@mail.example.com"),
        ("jаne@exаmple.com", "email", "jane@example.com"),
        ("+1 ２０２ 555 0143 7", "phone", None),
        ("four one one one 1111 1111 1111", "card", None),
    ]:
        text = f"Écrire à {disguised} ."
        assert [(k, text[s:e]) for k, s, e in pii.all_spans(text, pii.plain_spans(text)) if k == kind][-1:] == [(kind, disguised)]
        form = pii.Rewritten(text)
        assert len(form.start) == len(text)
    clean = "We met at noon. Look at the dot on the map, one two three times at home."
    assert pii.all_spans(clean, []) == []


@pytest.mark.parametrize("disguised", [
    # Made-up addresses, each with a plain remainder: look-alike letters, an invisible one, marks.
    "j\u043ehn.doe@example.com",
    "jane@example.c\u043em",
    "ja\u200bne.doe@example.com",
    "jane (dot) doe@example.com",
    "jane@example.co (dot) uk",
])
def test_partly_disguised_addresses_are_found_whole(disguised):
    text = f"Write to {disguised} today."
    plain = pii.plain_spans(text)
    found = pii.all_spans(text, plain)
    assert plain and set(plain) < set(found)
    assert disguised in [text[s:e] for _, s, e in found]


@pytest.mark.parametrize("domain", "pl se pt be no me co biz dev in us com info shop".split())
def test_spoken_addresses_count_under_any_usual_domain(domain):
    # Made-up addresses.
    spoken = f"anna at firma dot {domain}"
    text = f"Write to {spoken} today."
    assert [(k, text[s:e]) for k, s, e in pii.all_spans(text, [])] == [("email", spoken)]


def test_spoken_numbers_form_an_ip():
    # A made-up log line.
    text = "The host 192 dot 168 dot 1 dot 20 has 3 dot 5 million entries."
    assert [(k, text[s:e]) for k, s, e in pii.all_spans(text, [])] == [("ip", "192 dot 168 dot 1 dot 20")]


@pytest.mark.parametrize("text", [
    "Look at the dot in the middle.",
    "They stared at each dot as it moved.",
    "Look at this dot at noon, at that dot no more.",
    "We aim at a dot to the left of it.",
])
def test_prose_about_dots_is_no_address(text):
    assert pii.all_spans(text, []) == []


PIECES = st.lists(st.sampled_from(["a", "@", "b.c", ".", "_x@y.z", "1.2.3.4", "300", " ", "-", "4111 1111 1111 1111", "+1 (2", "0", ") 34567890"]), max_size=14)


@settings(max_examples=300, deadline=None)
@given(PIECES)
def test_plain_identifiers_equal_their_patterns(pieces):
    text = "".join(pieces)
    digits = lambda t: re.sub("[^0-9]", "", t)
    find = lambda p, ok=lambda t: True: [(m.start(), m.end()) for m in re.finditer(p, text) if ok(m[0])]
    want = {
        "email": find(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        "ip": find(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) < 256 for p in t.split("."))),
        "card": find(r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(digits(t)) <= 19 and pii._passes_luhn(digits(t))),
        "phone": find(r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    }
    got = pii.plain_spans(text)
    assert {k: [(s, e) for kind, s, e in got if kind == k] for k in pii.KINDS} == want
