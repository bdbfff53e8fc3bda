"""Operators that read single texts, on made-up rows; all personal data and secrets are invented."""

import base64
import gzip
import math
import os
import random
import re
from collections import Counter
from urllib.parse import quote

import numpy as np
import regex
import tiktoken
from pyspark.sql import functions as F

from blotter.llm import byte_bpe, secret_scan
from blotter.llm.decision_list import judge_quality, keep_good_documents, learn_decision_list
from blotter.llm.decontamination import Benchmark, HammingIndex, drop_contaminated, find_contamination, hash_words, words_of
from blotter.llm.disclosure import personal_data, sanitise
from blotter.llm.jobs import rank_file, verified_tokens
from blotter.llm.quality_model import score_quality
from blotter.llm.revisits import canonical_url, resolve_revisits
from blotter.llm.secret_scan import scan, scan_documents
from blotter.llm.text_statistics import with_text_statistics


def test_bpe_matches_the_reference_encoder():
    ranks = byte_bpe.Vocabulary.parse(rank_file()).ranks
    own = byte_bpe.Vocabulary(ranks, remembered=50)
    theirs = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(1)
    for _ in range(3000):
        text = "".join(pick.choice("aaabcdeé \n\tstRE01!#😀ß<|>\x1c\x85") for _ in range(pick.randint(0, 40)))
        (ids,) = own.encode_all([text])
        assert np.frombuffer(ids, "<u4").tolist() == theirs.encode_ordinary(text)
        assert own.decode(ids) == text.encode()
    (long,) = own.encode_all(["ab" * 50_000])
    assert own.decode(long) == b"ab" * 50_000


def test_short_pre_tokens_merge_as_in_the_queue():
    pick = random.Random(5)
    # Made-up ranks: the bytes a, b and d have none of their own.
    vocabulary = byte_bpe.Vocabulary({b"ab": 0, b"c": 3, b"abc": 1, b"bc": 2, b"aa": 5, b"aaab": 6})
    pieces = [bytes(pick.choices(b"abcd", k=pick.randint(1, 12))) for _ in range(3000)]
    assert list(vocabulary.merge_short(pieces)) == list(vocabulary.merge(pieces))


def test_ascii_text_splits_like_any_other():
    pick, signs = random.Random(6), [*map(chr, range(128)), *"   ''\n\n\tsdtrevm  aZ09" * 3]
    texts = ["".join(pick.choices(signs, k=12)) for _ in range(20_000)]
    assert all(re.findall(byte_bpe.ASCII_PATTERN, text) == regex.findall(byte_bpe.SPLIT_PATTERN, text) for text in texts)


def test_text_of_the_basic_plane_splits_like_any_other():
    pick, signs = random.Random(7), [*"   ''\n\n\tsdtrevm  aZ09-]^\\éß²½Ⅷ٣中\u0301\u2028\u3000\x1c\x85\xa0"]
    texts = ["".join(pick.choices(signs, k=12)) for _ in range(20_000)]
    every = "".join(f"{chr(c)}a {chr(c)}1" for c in range(0x10000) if not 0xD800 <= c < 0xE000)
    split = re.compile(byte_bpe.basic_plane_pattern()).findall
    assert all(split(text) == regex.findall(byte_bpe.SPLIT_PATTERN, text) for text in [*texts, every])


def test_bpe_of_odd_rows(odd_docs, no_docs):
    assert all(r.round_trip for r in verified_tokens(odd_docs, rank_file()).collect())
    assert verified_tokens(no_docs, rank_file()).count() == 0
    assert "TOKENIZER_DIR" in os.environ


def test_secrets_inside_nested_encodings():
    secret = "password=hunter2hunter2"
    packed = base64.b64encode(gzip.compress(f"see {secret}".encode())).decode()
    for hidden in (base64.b64encode(secret.encode()).decode(), quote(secret, safe=""), packed, quote(quote(packed, safe=""), safe="")):
        text = f"é some text {hidden} end"
        found = [s for s in scan(text) if s[0] == "encoded_assign"]
        assert found and all(12 <= a < b <= len(text) - 4 for _, a, b in found)
    assert scan(secret) == [("assign", 0, 23)]
    assert scan("token: abc") == [] and scan("") == []


def test_layers_of_any_size_and_content(monkeypatch):
    secret = b"password=hunter2hunter2"  # made up for the test
    pack = lambda data: base64.b64encode(data).decode()
    hidden = [
        pack(gzip.compress(b"first member ") + gzip.compress(b"then " + secret)),
        *(pack(gzip.compress(odd + b" and " + secret)) for odd in (b"\x01", b"\x00", "\xe9t\xe9".encode("latin-1"))),
        pack(b"\x00\xff " + secret),
        pack(gzip.compress(b"plain " + secret + b" and more" * 9 + b"end")[:-12]),
    ]
    for text in hidden:
        assert "encoded_assign" in {s[0] for s in scan(f"take {text} end")}
    monkeypatch.setattr(secret_scan, "PIECE_BYTES", 1000)
    monkeypatch.setattr(secret_scan, "OVERLAP_BYTES", 100)
    for before in range(900, 1100, 7):
        packed = pack(gzip.compress(b"lorem " * (before // 6) + b" " * (before % 6) + secret + b" ipsum" * 500))
        assert {s[0] for s in scan(packed)} == {"encoded_assign"}


def test_plain_secrets_match_the_patterns():
    patterns = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    pick = random.Random(8)
    parts = ["password", "Token", "api_key", "SECRET", "=", ": ", " ", '"', "AKIA", "ABCDEFGH12", "0123456789ab", "fedcba98", "xyz", "-", "\n"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 14)))
        expected = {(k, *m.span()) for k, (p, fits) in patterns.items() for m in re.finditer(p, text) if fits(m)}
        assert {s for s in scan(text) if s[0] in patterns} == expected


def test_every_place_of_a_repeated_encoded_secret():
    secret = "password=hunter2hunter2"  # made up for the test
    plain = base64.b64encode(secret.encode()).decode()
    hidden = [plain, quote(secret, safe=""), plain, base64.b64encode(gzip.compress(secret.encode())).decode()]
    text = "\n".join(f"line {h} end" for h in hidden)
    found = [(a, b) for kind, a, b in scan(text) if kind == "encoded_assign"]
    at = 0
    for h in hidden:
        at = text.index(h, at)
        assert any(at <= a < b <= at + len(h) for a, b in found)
        at += len(h)


def test_secrets_that_reach_beyond_their_encoded_part():
    # All secrets are made up for the test.
    for text in ("say password%3A hunter22 now", r'{"user": "kim", "password": "hunt\u0065r22"}'):
        ((kind, a, b),) = scan(text)
        assert kind == "encoded_assign" and text[a:b].startswith("password") and text[a:b].endswith("r22")


def test_secrets_in_wrapped_base64():
    pick = random.Random(4)
    noise = " ".join(str(pick.random()) for _ in range(30))
    plain = f"{noise[:50]} password=hunter2hunter2 {noise}".encode()  # made up for the test
    for data in (plain, gzip.compress(plain)):
        for before, after in (("see\n", "\nend"), ("-----BEGIN_A_MESSAGE-----\n", "\n-----END"), ("data: ", " end")):
            whole = before.rpartition("\n")[2] + base64.b64encode(data).decode().rstrip("=")
            lines = "\r\n".join(whole[i : i + 76] for i in range(0, len(whole), 76))
            text = before.rpartition("\n")[0] + "\n" + lines + after
            found = [text[a:b] for kind, a, b in scan(text) if kind == "encoded_assign"]
            assert any(len("".join(x.split())) >= 30 and "\r\n" in x for x in found)


def test_secrets_of_odd_rows(odd_docs, no_docs):
    assert scan_documents(odd_docs).where(F.size("spans") > 0).count() == 0
    assert scan_documents(no_docs).count() == 0


def test_personal_data_and_disclosing_terms(spark, no_docs, odd_docs):
    rows = [(i, f"Note {i} of day {i * 7}: zorblax wrote to kim@mail.example.org today") for i in range(6)]
    rows += [(i, f"plain text {i} about the day that someone wrote") for i in range(6, 60)]
    rows += [(60, "card 4111 1111 1111 1111, host 10.0.0.255, not 10.0.0.256, call +49 (30) 1234567")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, dict(rows)[r.doc_id][s.start : s.end]) for s in r.spans] for r in personal_data(docs).collect()}
    assert found[60] == [("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255"), ("phone", "+49 (30) 1234567")]
    assert ("email", "kim@mail.example.org") in found[2] and ("term", "zorblax") in found[2]
    assert ("term", "wrote") not in found[2] and found[30] == []
    clean = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert "zorblax" not in clean[2] and "[email]" in clean[2] and clean[30] == dict(rows)[30]
    assert sanitise(odd_docs).count() == 11 and personal_data(no_docs).count() == 0


def test_disclosing_terms_anywhere_in_any_document(spark):
    # Names and addresses are made up for the test.
    far = "plain words " * 20
    rows = [(i, f"Name: Zorblax\nEmail: kim@mail.example.org\n{far}{i} and ZORBLAX again") for i in range(6)]
    rows += [(i, f"{far}{i}") for i in range(6, 80)] + [(None, "only zorblax")]
    spans = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(rows)
    found = {i: [texts[i][s.start : s.end] for s in found if s.kind == "term"] for i, found in spans.items()}
    assert all({"Zorblax", "ZORBLAX"} <= set(found[i]) and "plain" not in found[i] for i in range(6))
    assert "zorblax" in found[None] and found[30] == []
    assert "kim" not in found[0]


def test_names_beside_addresses_that_each_stand_in_one_text(spark):
    # The name and all addresses are made up for the test.
    texts = {i: f"some text\nMail zorblax at box{i}@mail{i}.example.org\nrare{i % 5} common words" for i in range(4)}
    texts |= {i: f"rare{i % 5} common words at some mail" for i in range(4, 300)}
    # Once beside an address and twice elsewhere: an ordinary rare word.
    texts |= {300: "quark at other@mail.example.org", 301: "quark", 302: "a quark"}
    spans = personal_data(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    terms = {(r.doc_id, texts[r.doc_id][s.start : s.end]) for r in spans for s in r.spans if s.kind == "term"}
    assert terms == {(i, "zorblax") for i in range(4)}


def test_statistics_by_hand(spark, odd_docs):
    text = "a b c d e f\na b c d e x\na b c d e f #1!"
    row = with_text_statistics(spark.createDataFrame([(text,)], "text string")).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines) == (19, 21, 1, 0)
    # "a b c d e" stands three times and "b c d e f" twice.
    assert row.n_repeat_words == 17
    assert with_text_statistics(odd_docs).where("text is null").first().n_words == 0


def quality_rows(spark, n=400):
    """Good prose with label 1 and cluttered, repeating text with label 0."""
    pick = random.Random(9)
    words = ["stone", "river", "walks", "under", "quiet", "light", "seven", "paper", "green", "over"]
    text = lambda bad: " ".join(
        pick.choice(words) + str(pick.randint(0, 99)) * (not bad) + "###" * bad for _ in range(pick.randint(30, 90))
    )
    rows = [(i, text(i % 4 == 0), int(i % 4 != 0)) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_learned_rules_and_scores_tell_bad_documents(spark, odd_docs, no_docs):
    rows = quality_rows(spark)
    docs, labels = rows.select("doc_id", "text"), rows.select("doc_id", "quality")
    judged = judge_quality(with_text_statistics(docs), labels).join(labels, "doc_id").collect()
    assert all(r.kept == (r.quality == 1) for r in judged)
    scored = score_quality(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert scored and all(r.predicted == r.quality for r in scored)
    assert {r.doc_id for r in keep_good_documents(odd_docs, labels).collect()} <= {1, 2, 3, 10}
    assert keep_good_documents(odd_docs, labels.limit(0)).columns == odd_docs.columns
    assert score_quality(no_docs, labels).count() == 0
    assert {r.score for r in score_quality(odd_docs, labels.limit(0)).collect()} == {0.5}


def test_decision_list_without_bad_rows_keeps_all(spark):
    rows = spark.range(50).select("id", F.col("id").cast("double").alias("x"), F.lit(1).alias("ok"))
    assert learn_decision_list(rows, ["x"], "ok", "id").rules == []


def test_hamming_index_finds_all_within_the_radius():
    pick = np.random.default_rng(3)
    prints = pick.integers(0, 1 << 63, 300).astype(np.uint64)
    queries = prints[:50] ^ np.uint64(0b1011 << 20)
    found = {*zip(*(x.tolist() for x in HammingIndex(prints, 5).search(queries)), strict=True)}
    near = np.bitwise_count(queries[:, None] ^ prints[None]) <= 5
    assert found == {*zip(*(x.tolist() for x in np.nonzero(near)), strict=True)}


def test_benchmark_passages(spark, odd_docs, no_docs):
    pick = random.Random(2)
    item = " ".join(f"w{pick.randint(0, 999)}" for _ in range(40))
    words = item.split()
    docs = spark.createDataFrame(
        [
            (1, f"Before it. {item.upper()}, and after"),
            (2, "start " + " ".join(["other", *words[1:]]) + " end"),
            (3, " ".join(words[:12]) + " only a part"),
            (4, None),
        ],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, item[:3] + " zz")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_contamination(docs, items).collect()}
    assert set(found) == {(1, 7), (2, 7)}
    assert found[1, 7].similarity == 1 and found[1, 7].start == 11
    assert {r.doc_id for r in drop_contaminated(docs, items).collect()} == {3, 4}
    assert drop_contaminated(odd_docs, items).count() == 11 and find_contamination(no_docs, items).count() == 0
    assert find_contamination(docs, items.limit(0)).count() == 0


def test_documents_shorter_than_a_benchmark_item():
    words = [f"w{i}" for i in range(39)]
    items = Benchmark([" ".join(words), " ".join(f"v{i}" for i in range(60)), "one two", ""], 4, ())
    find = lambda part: items.find(hash_words(words_of(" ".join(part))))
    ((item, start, end, similarity),) = find(words[:-1])
    assert (item, start, end) == (0, 0, 38) and abs(similarity - 34 / 35) < 1e-9
    assert find(words[4:]) and not find(words[:30]) and not find(words[:3]) and not find([])


def passages_by_hand(texts, items):
    """``{(document, item): similarity}`` from every window of every text, over shingles as plain words."""
    shingles = lambda words: [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = {i: Counter(shingles(text.split())) for i, text in items.items()}
    weight = lambda s, item: math.log(1 + len(items) / (sum(s in c for c in counts.values()) if s in counts[item] else 1))
    found = {}
    for doc, text in texts.items():
        words = text.split()
        for item, own in counts.items():
            length = len(items[item].split())
            for start in range(max(1, len(words) - length + 1)):
                window = shingles(words[start : start + length])
                common = [at for at, shingle in enumerate(window) if shingle in own]
                part = Counter(window[common[0] : common[-1] + 1]) if common else Counter()
                both, either = (sum(n * weight(s, item) for s, n in c.items()) for c in (part & own, part | own))
                if both >= 0.8 * either:
                    found[doc, item] = max(found.get((doc, item), 0), round(both / either, 9))
    return found


def test_benchmark_passages_by_brute_force_and_in_any_blocks(spark):
    pick = random.Random(5)
    words = lambda n: [f"w{pick.randint(0, 9999)}" for _ in range(n)]
    common = words(12)  # A phrase that many items share.
    items = {i: " ".join(words(15) + common * (i % 2) + words(15)) for i in range(30)}
    texts = {}
    for i in range(90):
        passage = items[i % 30].split()
        if i % 3 == 1:
            passage[pick.randrange(len(passage))] = "changed"
        if i % 3 == 2:
            passage = passage[pick.randint(0, 2) : -2]
        texts[i] = " ".join(words(pick.randint(0, 50)) + passage + words(pick.randint(0, 50)))
    texts |= {100 + i: " ".join(words(40) + common + words(9)) for i in range(20)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items.items()], "item_id long, text string")
    expected = passages_by_hand(texts, items)
    assert 60 < len(expected) < 90 and not any(doc >= 100 for doc, _ in expected)
    for block_items in (1000, 7):
        found = find_contamination(docs, benchmark, block_items).collect()
        assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found} == expected
    assert {r.doc_id for r in drop_contaminated(docs, benchmark, 7).collect()} == {*texts} - {doc for doc, _ in expected}


def test_cut_passage_inside_a_longer_text():
    item = [f"w{i}" for i in range(40)]
    around = [f"v{i}" for i in range(50)]
    index = Benchmark([" ".join(item)], 1, ())
    ((_, start, end, similarity),) = index.find(hash_words(words_of(" ".join(around + item[:35] + around))))
    assert (start, end) == (50, 85) and abs(similarity - 31 / 36) < 1e-9
    assert not index.find(hash_words(words_of(" ".join(around + item[:30] + around))))


def test_revisits(spark):
    record = lambda i, kind, url, at, digest, **headers: (i, kind, url, at, digest, headers)
    rows = [
        record("r1", "response", "http://www.Example.org/a/", 10, "d1", ETag='"1"', Server="old", **{"Content-Length": "9"}),
        record("r2", "response", "https://example.org/a#x", 20, "d2", ETag='"2"'),
        record("v0", "revisit", "http://example.org/a", 10, "d1"),
        record("v1", "revisit", "http://example.org/a?utm_source=q", 15, None, ETag='W/"1"', Server="new", **{"Content-Length": "0"}),
        record("v2", "revisit", "http://example.org/a", 30, "d1"),
        record("v3", "revisit", "http://example.org/a", 31, None),
        record("v4", "revisit", None, 31, "d2"),
    ]
    kind = "record_id string, warc_type string, target_uri string, at long, payload_digest string, headers map<string,string>"
    records = spark.createDataFrame(rows, kind).withColumn("warc_date", F.timestamp_seconds("at"))
    found = {r.record_id: r for r in resolve_revisits(records).collect()}
    assert {k: (r.response_id, r.resolution) for k, r in found.items()} == {
        "v0": (None, "missing"),
        "v1": ("r1", "resolved"),
        "v2": ("r2", "changed"),
        "v3": ("r2", "unverified"),
        "v4": (None, "missing"),
    }
    assert found["v1"].headers == {"etag": 'W/"1"', "server": "new", "content-length": "9"}
    assert resolve_revisits(records.limit(0)).count() == 0
    assert records.select(canonical_url(F.lit("https://a.org:443/x?b=1&utm_id=3"))).first()[0] == "a.org/x?b=1"
