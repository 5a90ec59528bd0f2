"""Text-corpus operators against brute force, on small rows made up here."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import exact_dedup, licenses, line_quality, mixing, pii, sharding, simhash, toxicity, warc
from ledgerline.llm.graph import connected_components
from ledgerline.sources.tables import read_table

DDL = "doc_id long, text string, lang string, source string, shard int, kept string"
# Invented texts: NULL, empty, copies, a very long one, addresses and numbers.
LONG = "lorem ipsum " * 30_000
TEXTS = [
    (1, None), (2, ""), (3, " \t\n"), (4, "One two three four"), (5, "one  two three four\n"), (6, "One two three four"),
    (7, LONG), (8, LONG + "x"), (None, "One two three four"), (9, "a@b.com_x@y.org 1.2.3.4.5.6.7.8 999.1.1.1 +1 (2) 345-678 90"),
    (10, "ü😀 4111 1111 1111 1111 MIT License; CC-BY, the GNU General\nPublic License"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i else None, None if i == 4 else "host", 7, "clash") for i, t in TEXTS]
    return spark.createDataFrame(rows, DDL)


def by_id(rows):
    return {r["doc_id"]: r for r in rows}


def test_near_duplicates_are_grouped_by_close_fingerprints(docs):
    got = simhash.near_duplicate_report(docs).collect()
    assert len(got) == len(TEXTS)
    prints = {i: simhash.fingerprint(t) for i, t in TEXTS}
    group = {i: {i} for i in prints}
    for a in prints:
        for b in prints:
            if bin(prints[a] ^ prints[b]).count("1") <= 3 and group[a] is not group[b]:
                joined = group[a] | group[b]
                group |= {i: joined for i in joined}
    for row in got:
        assert row.fingerprint == f"{prints[row.doc_id]:016x}"
        assert row.component_id == min(i for i in group[row.doc_id] if i is not None)
    assert simhash.near_duplicate_report(docs.limit(0)).count() == 0
    assert simhash.drop_near_duplicates(docs).columns == docs.columns


def test_close_fingerprints_in_a_crowded_cell_stay_connected(spark, monkeypatch):
    prints = [1 << i for i in range(20)] + [(1 << 40) | (1 << 41) | (1 << i) for i in range(50, 60)]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "simhash long"))
    groups = {r.node: r.component for r in connected_components(links).collect()}
    assert len({groups[p] for p in prints[:20]}) == 1 and len({groups[p] for p in prints[20:]}) == 1
    monkeypatch.setattr(simhash, "CELL_BLOCK", 4)
    again = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "simhash long"))
    assert {r.node: r.component for r in connected_components(again).collect()} == groups


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 501), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(101)} | {500: 500, 501: 500}


def test_equal_texts_keep_the_longest_then_the_smallest_id(docs):
    got = by_id(exact_dedup.exact_duplicate_report(docs).collect())
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in TEXTS}
    for i, text in bare.items():
        same = [(-len(dict(TEXTS)[j] or ""), j is None, j) for j in bare if bare[j] == text]
        assert got[i].keep_id == min(same)[2] and got[i].group_size == len(same) and got[i].kept == (min(same)[2] == i)
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    left = exact_dedup.drop_duplicates(docs.unionByName(docs))
    assert left.columns == docs.columns and left.count() == len(set(bare.values()))


def test_texts_without_copies_move_once_at_most(spark, docs):
    doubled = docs.unionByName(docs)
    kept = {r.doc_id for r in exact_dedup.mark_duplicates(docs).where("kept").collect()}
    groups = {r.component_id for r in simhash.near_duplicate_report(docs).collect()}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for drop in (exact_dedup.drop_duplicates, simhash.drop_near_duplicates):
        for limit in (threshold, "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
            try:
                left = drop(doubled)
                ids = [r.doc_id for r in left.collect()]
                plan = left._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
            finally:
                spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            assert sorted(ids, key=str) == sorted(kept if drop is exact_dedup.drop_duplicates else groups, key=str)
            # All rows stay in place, or both joins read one shuffle of them.
            if limit == threshold:
                assert not re.search(r" Exchange hashpartitioning\((_print|simhash)", plan), plan
            else:
                assert re.search(r"ReusedExchange \[[^\]]*_row", plan), plan


def test_personal_data_spans(docs):
    got = by_id(pii.personal_data_report(docs).collect())
    assert got[9].spans == "email:0:7,email:7:15,ip:16:23,ip:24:31,phone:42:59"
    assert got[10].spans == "card:3:22" and got[1].spans == got[7].spans == ""
    assert got[1].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_account_numbers_before_capitals_and_lists_of_ids(spark):
    # Made-up sentences with a well-known example account and invented ids.
    texts = [
        "pay DE89370400440532013000 Anna",
        "DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX",
        "SSN 123-45-6789, 234-56-7890, 345-67-8901, 456-78-9012",
        "part 123-45-6789, 234-56-7890",
    ]
    got = by_id(pii.personal_data_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    ids = "national_id:4:15,national_id:17:28,national_id:30:41,national_id:43:54"
    assert [got[i].spans for i in range(4)] == ["iban:4:26", "iban:0:27", ids, ""]


def test_quality_counts_and_shared_lines(spark, docs):
    got = by_id(line_quality.quality_report(docs).collect())
    assert (got[7].n_words, got[7].n_repeat_words, got[7].base_failed) == (60_000, 60_000, True)
    assert (got[1].n_words, got[2].word_chars, got[3].n_dup_lines) == (0, 0, 0)
    own = "words of page {0} that no other page has {0} "
    menu = "home about contact imprint login search help terms privacy press jobs " * 3
    # Made-up pages: most of the text is a menu that all of them share.
    rows = [(i, f"{menu}\n" + own.format(chr(97 + i)), "h") for i in range(9)] + [(9, own.format("z") * 4, "h")]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    strict = line_quality.judge_quality(pages, limit=5, least_left=0.5).collect()
    assert {r.doc_id for r in strict if r.shared_chars} == set(range(9)) and not any(r.kept for r in strict if r.doc_id < 9)
    assert all(r.shared_chars == 0 for r in line_quality.judge_quality(pages, limit=9).collect())


def test_shared_lines_are_judged_by_their_share_of_the_host(spark):
    # Made-up pages: a notice on 30 of 300 pages, and on 30 of 1,000 of a larger host.
    rows = [(i, f"page {chr(200 + i)}" + "\nall rights reserved" * (i < 30), host) for host, n in (("a", 300), ("b", 1000)) for i in range(n)]
    judged = line_quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {(r.source, r.doc_id) for r in judged.where("shared_chars > 0").collect()} == {("a", i) for i in range(30)}


def test_widely_shared_lines_are_removed_from_the_text(spark):
    # Made-up pages with a menu line that all of them hold, once or twice.
    rows = [(i, f"Menu 1\n\nown {chr(200 + i)}\n menu 2 \nend {chr(200 + i)}\n", "h") for i in range(20)] + [(20, None, "h"), (21, "a\n\nb", "h")]
    got = by_id(line_quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect())
    assert all(got[i].clean_text == f"\nown {chr(200 + i)}\nend {chr(200 + i)}\n" for i in range(20))
    assert (got[20].clean_text, got[21].clean_text) == (None, "a\n\nb")


def test_license_phrases_and_rules(docs):
    got = by_id(licenses.license_report(docs).collect())
    assert (got[10].n_base, got[10].base_labels, got[10].first_word, got[10].last_word) == (3, "cc-by,gpl,mit", 5, 10)
    assert (got[1].n_words, got[1].score, got[1].first_word) == (0, 0.0, None)


def test_licenses_are_known_by_tags_short_names_and_sentences(spark):
    tags = {
        "MIT": "mit", "Apache-2.0": "apache", "BSD-3-Clause": "bsd", "BSD-2-Clause": "bsd", "ISC": "isc", "MPL-2.0": "mpl",
        "AGPL-3.0": "agpl", "EPL-2.0": "epl", "Zlib": "zlib", "BSL-1.0": "boost", "OFL-1.1": "ofl", "EUPL-1.2": "eupl",
        "GPL-2.0-or-later": "gpl", "MIT OR Apache-2.0": "apache,mit", "CC-BY-SA-4.0": "cc-by,cc-by-sa",
    }
    wanted = {f"// SPDX-License-Identifier: {tag}\n": label for tag, label in tags.items()} | {
        "Licensed under Apache 2.0.": "apache",
        "Covered by MPL version 2.0": "mpl",
        "Covered by EPL version 2.0": "epl",
        "Released under MIT": "mit",
        "Permission is hereby granted, free of charge, to any person": "mit",
        "Redistribution and use in source and binary forms, with": "bsd",
        "He studied at MIT, wrote Python 3 and read of the Apache 2 server": "",
    }
    rows = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    got = by_id(licenses.license_report(rows).collect())
    assert {text: got[i].labels for i, text in enumerate(wanted)} == wanted


def test_shards_are_gapless_and_grow_consistently(spark):
    keys = spark.range(3000).selectExpr("id AS doc_id", "CAST(id % 7 AS string) AS text")
    rows = sharding.shard_report(keys).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert len(slots) == 16 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 100 < sum(r.grown_shard == 16 for r in rows) < 260


def test_jumps_follow_the_rule_for_any_number_of_shards(spark):
    def landed(key, shards):
        at, ahead = 0, 0
        while ahead < shards:
            at = ahead
            ahead = int((at + 1) / min((((draws[key, at] % 2**64) >> 1) + 1) / 2**63, 1.0))
        return at

    pairs = spark.range(40).crossJoin(spark.range(1500).selectExpr("CAST(id AS int) AS at"))
    draws = {(r.id, r.at): r.draw for r in pairs.selectExpr("id", "at", "xxhash64(id, at) AS draw").collect()}
    for shards in (1, 2, 16, 1500):
        got = spark.range(40).select("id", sharding.jump_shard(F.col("id"), shards).alias("shard")).collect()
        assert {r.id: r.shard for r in got} == {k: landed(k, shards) for k in range(40)}


def test_archives_round_trip_across_byte_ranges(spark, tmp_path):
    # Stored payloads full of false gzip starts, read in ranges smaller than one record.
    rows = [(i, "http://a/ b", bytearray(b"\x1f\x8b\x08\x00" * i + bytes([i]) * 900)) for i in range(60)]
    rows += [(100, None, None), (101, "u", bytearray()), (102, "u", rows[5][2])]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload binary").coalesce(1)
    warc.write_archives(pages, str(tmp_path / "a"), level=0)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(rows)
    assert all(got[i].payload == payload for i, _, payload in rows[:60])
    assert (got[101].refers_to, got[102].refers_to, got[102].payload_bytes, got[0].url) == (100, 5, 920, "http://a/%20b")


def test_archives_of_other_writers_are_read(spark, tmp_path):
    def member(kind, block, more=""):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:1-2>\r\n{more}Content-Length: {len(block)}\r\n\r\n"
        return gzip.compress(head.encode() + block + b"\r\n\r\n")

    # A made-up archive with the usual first record and no digests.
    http = "Content-Type: application/http; msgtype=response\r\nWARC-Target-URI: http://a/\r\n"
    members = [member("warcinfo", b"software: x\r\n"), member("response", b"HTTP/1.1 200 OK\r\n\r\nhello", http)]
    # Plain records whose data holds the sign between records, and gzip starts.
    odd = b"HTTP/1.1 200 OK\r\n\r\n" + b"a\r\n\r\nWARC/ \x1f\x8b\x08\x00" * 90
    plain = b"".join(map(gzip.decompress, members + [member("response", odd, http)] * 5))
    (tmp_path / "a.warc").write_bytes(b"".join(members))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "one.warc.gz").write_bytes(gzip.compress(plain, 0))
    (tmp_path / "plain.warc").write_bytes(plain)
    two = [("response", None, "http://a/", b"hello"), ("warcinfo", None, None, b"software: x\r\n")]
    more = sorted(two + [("response", None, "http://a/", odd.partition(b"\r\n\r\n")[2])] * 5, key=str)

    def read(name, **options):
        rows = warc.read_archives(spark, str(tmp_path / name), **options).collect()
        return sorted(((r.record_type, r.page_id, r.url, r.payload and bytes(r.payload)) for r in rows), key=str)

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (before, "700"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            assert read("a.warc") == read("b.warc.gz") == sorted(two, key=str)
            assert read("one.warc.gz") == read("plain.warc", compressed=False) == more
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    with pytest.raises(Exception, match="compressed=False"):
        read("plain.warc")


def test_archive_report_tells_of_repeated_pages(spark):
    # Made-up pages: NULL, empty and equal ones.
    rows = [(3, "u", "ä"), (1, None, "ä"), (2, "u", None), (5, "u", ""), (6, "u", "x" * 100_000)]
    got = {r.page_id: r for r in warc.archive_round_trip(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for page, _, html in rows:
        same = min(i for i, _, other in rows if (other or "") == (html or ""))
        data = (html or "").encode()
        wanted = (page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert tuple(got[page]) == (*wanted, *(("response", None) if same == page else ("revisit", same)))
    assert warc.archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_mixture_meets_its_targets(spark):
    cells = [("a", "en", "x", 900), ("a", "de", "y", 50), ("b", "en", "y", 30), ("b", "de", "x", 20)]
    table = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    mix = mixing.fit_mixture(table, {"en": 0.5, "de": 0.5}, {"x": 0.52, "y": 0.48})
    source = {r.source: r.factor for r in mix.sources.collect()}
    share = {"en": 0.0, "x": 0.0}
    for s, lang, topic, tokens in cells:
        weight = tokens * source[s] * mix.langs[lang] * mix.topics[topic]
        share = {k: v + weight * (k in (lang, topic)) for k, v in share.items()}
    assert share == pytest.approx({"en": 0.5, "x": 0.52}, abs=1e-3)


@pytest.fixture(scope="module")
def mixed(spark):
    # Made-up documents: two sources, one of them large, and few in German.
    rows = [(i, f"word{i} " * 300, "de" if i % 10 == 0 else "en", "big" if i % 4 else "small") for i in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def shares(sampled, column):
    rows = sampled.selectExpr(column, "tokens * probability AS drawn").collect()
    whole = sum(r.drawn for r in rows)
    return {k: sum(r.drawn for r in rows if r[column] == k) / whole for k in {r[column] for r in rows}}


def test_sampled_shares_meet_the_targets_where_documents_run_out(mixed):
    raised = {"de": 0.1**mixing.FLATTEN, "en": 0.9**mixing.FLATTEN}
    sampled = mixing.sample_mixture(mixed, langs=raised)
    assert shares(sampled, "lang") == pytest.approx({k: v / sum(raised.values()) for k, v in raised.items()}, rel=0.01)


def test_default_shares_never_cost_documents(spark, mixed):
    # Made-up documents: one German note among many texts is all that its topic and language have.
    tiny = spark.createDataFrame([(1000, "12345 " * 60, "xx", "tiny")], mixed.schema)
    sampled = mixing.sample_mixture(mixed.unionAll(tiny))
    drawn, whole = sampled.selectExpr("sum(tokens * probability)", "sum(tokens)").first()
    assert drawn == pytest.approx(mixing.KEEP * whole, rel=0.01)
    assert shares(sampled, "lang")["de"] > 0.105 and sampled.where("lang = 'xx'").first().probability > 0.95


def test_mixture_takes_given_targets(spark, mixed):
    wanted = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("absent", 5.0)], "source string, share double")
    sampled = mixing.sample_mixture(mixed, langs={"en": 3, "de": 1}, sources=wanted)
    assert shares(sampled, "source") == pytest.approx({"big": 0.5, "small": 0.5}, rel=0.02)
    assert shares(sampled, "lang") == pytest.approx({"en": 0.75, "de": 0.25}, rel=0.02)


def test_mixing_handles_odd_rows(docs):
    got = mixing.mixing_report(docs).collect()
    assert len(got) == len(TEXTS) and all(r.sampled for r in got if not r.tokens)
    assert mixing.mixing_report(docs.limit(0)).count() == 0


def test_toxicity_on_documents_the_model_never_saw(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.train_on_labels(docs, labels.where("doc_id % 2 = 0"))
    unseen = toxicity.with_toxicity(docs.join(labels.where("doc_id % 2 = 1"), "doc_id"), model)
    rows = unseen.selectExpr("toxic = 1 AS given", "toxic_probability >= 0.5 AS found").collect()
    caught = sum(r.given and r.found for r in rows)
    # Two thousand labels in four languages; with ten thousand, 99 % are caught.
    assert caught >= 0.8 * sum(r.given for r in rows) and caught >= 0.95 * sum(r.found for r in rows)
