"""Text operators against brute force, on small rows built here.

All names, numbers, addresses and credentials in these texts are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter
from datetime import date
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quadrel.llm import (
    bpe,
    decontamination,
    jobs,
    language_id,
    pseudonyms,
    simhash,
    suffixes,
)
from quadrel.llm.components import connected_components
from quadrel.llm.shipping import ship_package

WORDS = "river stone under market quiet seven lantern paper north winter copper field".split()


def prose(seed, words=60):
    choose = random.Random(seed)
    return " ".join(choose.choice(WORDS) + choose.choice(["", "ly", "s", "ed"]) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Ordinary texts with copies and shared passages, and odd rows; some columns clash."""
    ship_package(spark)
    shared = prose(99, 40)
    texts = [prose(i) for i in range(30)]
    texts += [texts[0], texts[0], texts[3] + " tail", f"{prose(40)} {shared}", f"{shared} {prose(41)}"]
    texts += [None, "", " ", "a", "é" * 150, "ab" * 400, prose(7, 4000), "12 34"]
    rows = [(i, t, "x", i, None) for i, t in enumerate(texts)]
    rows += [rows[5], (None, texts[1], None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, fingerprint string, id long, place string"
    )


def test_bpe_matches_the_published_tokenizer(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)
    words, library = bpe.read_vocabulary(path), Tokenizer.from_file(path)
    odd = ["ΑΣ Σ", "don't  STOP...now", "<|endoftext|>x", "\x1c a\x85b", "x²Ⅷ１", "q" * 500, "é"]
    more = spark.createDataFrame([(t,) for t in odd], "text string")
    texts = documents.select("text").union(more)
    found = texts.select("text", bpe.encode("text", words).alias("ids"), bpe.count_tokens("text", words).alias("n"))
    for row in found.withColumn("decoded", bpe.decode("ids", words)).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.n) == (ids, len(ids))
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_near_duplicates_are_the_components_of_close_fingerprints(documents):
    rows = simhash.near_duplicates(documents).collect()
    texts = {r.doc_id: r.text for r in documents.collect() if r.doc_id is not None}
    prints = {i: simhash.simhash(t, 3) for i, t in texts.items()}
    reach = {i: {j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2} for i in prints}
    assert len(rows) == documents.count()
    for row in (r for r in rows if r.doc_id is not None):
        seen, queue = set(), [row.doc_id]
        while queue:
            if (i := queue.pop()) not in seen:
                seen.add(i)
                queue.extend(reach[i])
        assert row.component_id == min(seen)


def test_crowded_keys_are_linked_without_comparing_all(monkeypatch):
    centre, bits = 0x0123456789ABCDEF, range(33, 63, 3)
    near = sorted({centre} | {centre ^ (1 << a) ^ (1 << b) for a in bits for b in bits})
    batch = pa.RecordBatch.from_arrays([pa.array([5 << 32] * len(near)), pa.array(near)], ["key", "f"])
    monkeypatch.setattr(simhash, "GROUP", 3)
    groups = {}
    for found in simhash._near(iter([batch])):
        for differing, common, own in zip(*(c.to_pylist() for c in found.columns)):
            groups.setdefault((differing, common), set()).add(own)
    linked = {pair for group in groups.values() for pair in combinations(sorted(group), 2)}
    assert linked == {(a, b) for a, b in combinations(near, 2) if (a ^ b).bit_count() <= 2}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for row in found:
        groups.setdefault(row.component, set()).add(row.node)
    assert sorted(map(len, groups.values())) == [30, 41]


def without_repeats_by_brute_force(texts):
    """What is left of each text, by its key; the texts come in the order of their keys."""
    seen, wanted = set(), {}
    for key, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            string = data[at : at + 100]
            if string in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(string)
        wanted[key] = bytes(b for b, g in zip(data, gone) if not g)
    return wanted


def test_repeats_are_removed_to_the_byte(documents):
    rows = documents.where("doc_id IS NOT NULL").distinct()
    wanted = without_repeats_by_brute_force({r.doc_id: r.text for r in rows.collect()})
    found = {r.doc_id: bytes(r.kept) for r in suffixes.without_repeats(rows).collect()}
    assert found == wanted
    everything = suffixes.without_repeats(documents)
    assert everything.count() == documents.count()


@pytest.mark.parametrize("partitions", [1, 7])
def test_repeated_rows_and_shared_ids_keep_what_comes_first(spark, partitions):
    start, end = prose(50, 60), prose(51, 60)
    rows = [(i, prose(i)) for i in range(5)] * 3 + [(None, prose(60)), (None, prose(61))] * 2
    # Different texts under one id: edited, shortened, with passages of their own and shared ones.
    rows += [(7, f"{start} {prose(52, n)} {end}") for n in (1, 5, 30)] + [(7, start[:150]), (7, end)]
    rows += [(7, f"{prose(70 + i, 9)} {start[i:]}") for i in range(6)] + [(8, start), (8, prose(3)), (7, end)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    hashed = F.xxhash64("doc_id", F.encode("text", "UTF-8"))
    last = F.shiftrightunsigned(hashed, 2) + suffixes.NO_ID
    keys = documents.select("*", F.coalesce("doc_id", last).alias("id"), F.shiftrightunsigned(hashed, 24).alias("place"))
    keyed = [((r.id, r.place), r) for r in keys.collect()]
    wanted = without_repeats_by_brute_force({key: r.text for key, r in keyed})
    found = Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in suffixes.without_repeats(documents).collect())
    assert found == Counter((r.doc_id, len(r.text), wanted[key]) for key, r in keyed)


def test_benchmark_items_are_found_like_by_comparing_all(spark, documents):
    items = [(1, prose(99, 40)), (2, prose(3, 30)), (3, prose(1234, 30)), (4, "too short"), (5, None)]
    items += [(6, prose(41, 20).upper()), (1, prose(99, 40))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = documents.select("doc_id", "text", decontamination.matches("text", benchmark).alias("m"))
    for row in found.collect():
        words, wanted = re.findall(r"\w+", (row.text or "").lower()), []
        for item, text in items:
            own = re.findall(r"\w+", (text or "").lower())
            shingles = Counter(decontamination._shingles(own))
            size = min(len(own), len(words))
            likeness = [
                decontamination._likeness(Counter(decontamination._shingles(words[a : a + size])), shingles)
                for a in range(len(words) - size + 1)
                if len(own) >= 5 and size >= 5
            ]
            if max(likeness, default=0) >= 0.8:
                wanted.append(item)
        assert sorted(m.item_id for m in row.m) == sorted(wanted)


def test_language_is_learned(spark):
    def text(letters, seed):
        choose = random.Random(seed)
        return " ".join("".join(choose.choices(letters, k=5)) for _ in range(30))

    rows = [(text("abcde", i), "one") for i in range(60)] + [(text("cdefg", i), "two") for i in range(60)]
    rows += [(None, "one"), ("", "two"), ("123", "one"), ("abc", None), rows[0], rows[0]]
    learned = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.fit(learned)
    new = spark.createDataFrame(
        [(text("abcde", 900 + i), "one") for i in range(20)]
        + [(text("cdefg", 900 + i), "two") for i in range(20)]
        + [(None, "und"), ("", "und"), ("12 3.", "und")],
        "text string, lang string",
    )
    for row in new.select("lang", language_id.predict("text", model).alias("p")).collect():
        assert row.p.lang == row.lang and 0 <= row.p.score <= 1
    nothing = language_id.fit(learned.limit(0))
    assert {r.p.lang for r in new.select(language_id.predict("text", nothing).alias("p")).collect()} == {"und"}


def test_pseudonyms_keep_format_and_links(spark):
    texts = [
        "card 4111111111111111 or 4111 1111 1111 1111, not 4111111111111112",
        "born 1984-02-29, never 1985-02-30; call +1 (212) 555-0100 or 10.1.2.3",
        "mail ann.b7@example.com password=abcdef123456 ssn 123-45-6789",
        "again 4111111111111111",
        "no data in 12 words",
        "",
        None,
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    out = [r.p for r in df.select("i", pseudonyms.pseudonymized("text", "k").alias("p")).orderBy("i").collect()]
    def shape(text):
        text = re.sub(r"\d+(\.\d+){3}", "address", text)
        return re.sub("[a-z]", "a", re.sub(r"\d", "9", text))

    assert [shape(t) for t in out[:4]] == [shape(t) for t in texts[:4]] and out[4:] == texts[4:]
    card = re.search(r"\d{16}", out[0])[0]
    digits = [int(c) for c in card[::-1]]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert card != "4111111111111111" and out[3] == f"again {card}"
    assert "4111111111111112" in out[0] and "1985-02-30" in out[1]
    for value in ("1984-02-29", "555-0100", "10.1.2.3", "ann.b7", "abcdef123456", "123-45-6789"):
        assert value not in "".join(out[:3])


def test_phone_numbers_of_any_area_code_are_replaced(spark):
    numbers = ["+1 (017) 555-7713", "(139) 555-2766", "212-155-0100", "212-555-0100", "000.000.0000"]
    numbers += [f"{area:03}-{exchange:03}-0100" for area in range(0, 1000, 37) for exchange in (0, 199, 200, 999)]
    df = spark.createDataFrame([(n,) for n in numbers], "n string")
    found = {r.n: r.p for r in df.select("n", pseudonyms.pseudonymized("n", "k").alias("p")).collect()}

    def usual(number):
        digits = re.sub(r"\D", "", number)[-10:]
        return digits[0] > "1" and digits[3] > "1"

    assert len({re.sub(r"\D", "", p)[-10:] for p in found.values()}) == len(found)
    for number, other in found.items():
        assert other != number and re.sub(r"\d", "9", other) == re.sub(r"\d", "9", number)
        assert usual(other) == usual(number)


def test_common_formats_are_replaced(spark):
    """The values are made up for the test."""
    values = ["12/31/1999", "02-29-1984", "31-12-1999", "212 555 0100", "+1 212 555 0100", "+12125550100"]
    values += ["+49 30 1234567", "+49 (0)171 1234567", "0049 171 1234567", "030/1234567", "+33 6 12 34 56 78"]
    values += ["06 12 34 56 78", "+34 612 345 678", "612 34 56 78", "+7 912 345-67-89"]
    secrets = ["access_token=abcdef123456", "client_secret: 'abcdef123456", '"api_key": "abcdef123456']
    secrets += ["password=" + "abcdef123456" * 2_000]
    same = ["13/31/1999", "02/30/1999", "12 345 678", "in 1999 31 12"]
    df = spark.createDataFrame([(f"x {v} y",) for v in values + secrets + same], "v string")
    found = {r.v[2:-2]: r.p[2:-2] for r in df.select("v", pseudonyms.pseudonymized("v", "k").alias("p")).collect()}
    for value in values:
        assert found[value] != value and re.sub(r"\d", "9", found[value]) == re.sub(r"\d", "9", value)
    for value in secrets:
        name, secret = re.fullmatch(r"(.*[=:]\W*)(\w+)", value).groups()
        assert found[value].startswith(name) and secret[:12] not in found[value] and len(found[value]) == len(value)
    assert all(found[value] == value for value in same)
    assert found["+33 6 12 34 56 78"].endswith(found["06 12 34 56 78"][1:])


def test_month_first_dates_stay_apart(spark):
    days = spark.sql("SELECT explode(sequence(DATE'1999-01-01', DATE'2004-12-31')) AS d").where("day(d) > 12")
    dates = days.select(F.date_format("d", "MM/dd/yyyy").alias("v"))
    found = [r.p for r in dates.select(pseudonyms.pseudonym(F.col("v"), "k").alias("p")).collect()]
    assert len(set(found)) == len(found) == 221 * 6 + 2
    for month, day, year in (map(int, p.split("/")) for p in found):
        assert date(year, month, day) and day > 12 and 1900 <= year < 2100


def test_permutation_reaches_every_number(spark):
    numbers = spark.range(319 * 7).select(pseudonyms.permuted(F.col("id"), 319, 7, "k").alias("p"))
    assert sorted(r.p for r in numbers.collect()) == list(range(319 * 7))


@pytest.mark.parametrize("operator", ["near", "repeats", "benchmark", "tokens"])
def test_empty_tables_give_empty_results(documents, operator, spark):
    none = documents.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    results = {
        "near": lambda: simhash.near_duplicates(none),
        "repeats": lambda: suffixes.without_repeats(none),
        "benchmark": lambda: none.select(decontamination.matches("text", items)),
        "tokens": lambda: none.select(bpe.encode("text", jobs.vocabulary())),
    }
    assert results[operator]().collect() == []


def test_whole_secrets_are_replaced_and_prose_is_not(spark):
    """The credentials are made up for the test."""
    secrets = [
        "api_key=sk_live_abc123def456", "secret=aB3/xY9+kLm2Qw8z", "password=hunter2!", "password=Tr0ub4dor-3xyz",
        "token: dGhpcyBpcyBhIHRlc3Q+/w==", "password=monkey", 'password: "correct horse battery"', "passwd:letmein",
        "secret => 'Zebra'", "token=" + "k9-" * 20_000,
    ]
    prose = ["The secret: patience.", "Password: required", "a token of thanks", "tokens: 12345678", "no secret = no"]
    df = spark.createDataFrame([(f"x {v} y",) for v in secrets + prose], "v string")
    found = {r.v[2:-2]: r.p[2:-2] for r in df.select("v", pseudonyms.pseudonymized("v", "k").alias("p")).collect()}
    for value in prose:
        assert found[value] == value
    for value in secrets:
        name, secret = re.fullmatch(r"(\w+[ =:>]+[\"']?)(.*)", value).groups()
        new = found[value].removeprefix(name)
        assert found[value].startswith(name) and len(new) == len(secret)
        kept = [a == b for a, b in zip(secret, new) if a.isalnum()]
        assert sum(kept) < len(kept) / 2
    assert df.limit(0).select(pseudonyms.pseudonymized("v", "k")).collect() == []


def test_numbers_are_permuted_as_by_a_network_in_plain_python(spark):
    left, right, key = 319, 229, "k"

    def permuted(value):
        a, b = divmod(value, right)
        for turn in range(1, pseudonyms.ROUNDS + 1):
            half = b if turn % 2 else a
            shift = int(hashlib.sha256(f"{key}|{turn}|{half}".encode()).hexdigest()[:12], 16)
            a, b = ((a + shift) % left, b) if turn % 2 else (a, (b + shift) % right)
        return a * right + b

    numbers = spark.range(500).select("id", pseudonyms.permuted(F.col("id"), left, right, key).alias("p"))
    assert all(r.p == permuted(r.id) for r in numbers.collect())


def test_without_a_key_a_run_draws_its_own(monkeypatch):
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    assert len(jobs.pseudonym_key()) == 64 and jobs.pseudonym_key() == jobs.pseudonym_key()
    monkeypatch.setenv("PSEUDONYM_KEY", "mine")
    assert jobs.pseudonym_key() == "mine"


def simhash_of(text):
    """The fingerprint of three-word shingles, bit by bit."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_counting_bits_one_by_one(spark):
    texts = ["", " \t", "One", "one two", "a b c d e f", "É a B\x0bc a B c", "x y " * 500, None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in simhash.near_duplicates(df, words=3).collect():
        assert r.fingerprint % 2**64 == simhash_of(texts[r.doc_id] or "")


def test_few_rows_meet_under_the_hash_of_a_frequent_passage(monkeypatch):
    """A passage in every document is sent twice by a task, and known in all others."""
    monkeypatch.setattr(suffixes, "STEP", 4_096)
    passage = prose(1, 40)
    texts = [f"{prose(i + 2, 30)} {passage}".encode() for i in range(300)]
    ids = pa.array(range(300), pa.int64())
    batch = pa.RecordBatch.from_arrays([ids, ids, pa.array(texts, pa.binary())], names=["id", "place", "bytes"])
    rows = [r for found in suffixes._marked(iter([batch])) for r in found.to_pylist()]
    assert max(Counter(slot for slot, _ in {(r["slot"], r["id"]) for r in rows}).values()) <= 3
    flagged = {r["id"] for r in rows if r["span"] & suffixes.KNOWN}
    assert len(flagged) >= 290
