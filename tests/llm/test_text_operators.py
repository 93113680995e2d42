"""Text operators against brute force, round trips and known answers.

All texts, addresses and chat turns here are made up for the tests.
"""

from __future__ import annotations

import io
import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from placetally.llm import (
    chat_format, fingerprints, language_profiles, personal_data, piece_tokenizer, quality_rules,
    sequence_packing, similarity_join, warc,
)

ODD = [(1, None), (2, ""), (None, "x"), (3, "  \n "), (4, "same text"), (4, "same text"), (5, "long " * 30_000)]
SCHEMA = "doc_id long, text string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Odd rows with a column whose name the operators use themselves."""
    return spark.createDataFrame(ODD, SCHEMA).withColumn("content", F.lit("kept"))


def test_pieces_equal_the_library(spark):
    import sentencepiece

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    texts = [
        None, "", " ", "a  b ", "▁x", "<s>", "ab" * 500, "a" * 999, " " * 14, " " * 3000 + "x",
        *("".join(rng.choices("ab  é漢\n▁the.", k=40)) for _ in range(200)),
    ]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    ids = frame.select("text", piece_tokenizer.encode(F.col("text"), model).alias("ids"))
    for row in ids.withColumn("back", piece_tokenizer.decode(F.col("ids"), model)).collect():
        assert row["ids"] == library.encode(row["text"] or "")
        assert row["back"] == library.decode(row["ids"])


def test_words_are_cut_where_no_piece_reaches_across():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        joined = piece_tokenizer.PieceModel(file.read()).joined
    words = piece_tokenizer._words(pa.array(["then, then.\nthen", "", "▁é", "then"]), joined)
    assert words.to_pylist() == [[" then", ",", " then", ".", "\n", "then"], [], ["  é"], [" then"]]


def test_repeats_equal_brute_force():
    rng = random.Random(2)
    for _ in range(60):
        text = [rng.randrange(rng.choice([1, 3, 8])) for _ in range(30)]
        longest = [0] * 30
        for i, j in combinations(range(30), 2):
            k = 0
            while j + k < 30 and text[i + k] == text[j + k]:
                k += 1
            longest[i], longest[j] = max(longest[i], k), max(longest[j], k)
        assert quality_rules.repeat_lengths(np.zeros(30, np.int64), np.array(text)).tolist() == longest


def test_quality_keeps_clean_and_drops_repetitive(spark, odd_rows):
    clean = words(random.Random(3), 200)
    rows = [(1, clean), (2, "buy it now " * 50), (3, "too short")]
    assert [r["doc_id"] for r in quality_rules.keep_good(spark.createDataFrame(rows, SCHEMA)).collect()] == [1]
    assert quality_rules.keep_good(odd_rows).count() == 0


def test_similar_documents_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "FAMILY_BLOCK", 20)
    rng, rows = random.Random(4), [(0, None), (1, ""), (2, "a"), (3, "A")]
    for family in range(12):
        base = words(rng, rng.choice([12, 30, 80])).split()
        for _ in range(30 if family == 0 else 4):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "new"
            rows.append((len(rows), " ".join(copy)))
    sets = {}
    for i, text in rows:
        found = (text or "").lower().split()
        sets[i] = {tuple(found[k:k + 3]) for k in range(max(1, len(found) - 2))} if found else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 90 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    result = similarity_join.near_duplicates(spark.createDataFrame(rows, SCHEMA), words=3, similar=90).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in result} == {i: (len(sets[i]), component[i]) for i in sets}


def test_ip_addresses_may_have_zero_parts(spark):
    good = ["10.0.0.1", "192.168.0.1", "127.0.0.1", "0.0.0.0", "8.8.8.8", "1.00.007.255"]
    rows = [(i, f"host {address} is up") for i, address in enumerate([*good, "1.2.3.256", "1.0256.3.4"])]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [[s["value"] for s in row["known"]] for row in found] == [*([address] for address in good), [], []]


def test_context_finds_unseen_identifiers(spark):
    rows = [(i, f"please call +1 (555) 010-{i:04d} today") for i in range(100)]
    rows += [(500, "please call 5550109999 today"), (501, "built in 20240131 batches"), (502, None)]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [s["kind"] for s in found[7]["known"]] == ["phone"]
    assert [(s["kind"], s["value"]) for s in found[500]["learned"]] == [("phone", "5550109999")]
    assert not found[501]["learned"] and not found[502]["known"]


def test_context_is_found_among_varied_words(spark):
    """Made-up phone numbers, a third of them in a format that only context tells."""
    rng = random.Random(9)
    rows = [(i, f"{words(rng, 2)} call +1 (555) 010-{i:04d} {words(rng, 2)}") for i in range(100)]
    rows += [(i, f"{words(rng, 2)} call (555) 010-{i:04d} {words(rng, 2)}") for i in range(100, 150)]
    rows += [(i, f"{words(rng, 2)} in {i} {words(rng, 2)}") for i in range(1900, 1990)]
    rows += [(2000, "built in 20240131 batches"), (2001, "found in +1 (555) 010-7777 lists")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA)).filter(F.size("learned") > 0).collect()
    assert {r["doc_id"]: [(s["kind"], s["value"]) for s in r["learned"]] for r in found} == {
        i: [("phone", f"(555) 010-{i:04d}")] for i in range(100, 150)
    }


def test_masking_keeps_rows_and_columns(odd_rows):
    masked = personal_data.mask_personal_data(odd_rows)
    assert masked.columns == odd_rows.columns and masked.count() == len(ODD)


def test_chats_read_back(spark):
    rng, parts = random.Random(6), ["<s>", "</s>", "[INST]", "[/INST]", "\\", "<", "[", "x", "\n", "é"]
    rows = [(i // 4, i % 4, rng.choice(["user", "assistant"]), "".join(rng.choices(parts, k=6))) for i in range(400)]
    result = chat_format.format_chats(spark.createDataFrame(rows + [(999, 0, None, None)], "conv_id long, turn long, role string, text string"))
    for row in result.select("conv_id", chat_format.parse(F.col("formatted")).alias("turns")).collect():
        assert [tuple(t) for t in row["turns"]] == ([r[2:] for r in rows if r[0] == row["conv_id"]] or [("", "")])


@pytest.mark.parametrize("packed", [True, False])
def test_damaged_archives_lose_only_the_damaged_record(packed):
    records = [warc.record_bytes(i, None, b"<p>%d</p>" % i * 50) for i in range(10)]
    parts = [warc._member(r) if packed else r for r in records]
    data = bytearray(b"".join(parts))
    data[sum(map(len, parts[:4])) + len(parts[4]) // 2] ^= 0x41
    found = list(warc.salvage(io.BytesIO(data), len(data)))
    assert [warc._number(h["warc-record-id"]) for _, _, h, block in found if block is not None] == [0, 1, 2, 3, 5, 6, 7, 8, 9]
    assert [(a, b) for a, b, _, block in found if block is None] == [(sum(map(len, parts[:4])), sum(map(len, parts[:5])))]


def test_pieces_of_documents_hold_the_tokenizers_ids(spark):
    import tokenizers

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    library = tokenizers.Tokenizer.from_str(content)
    # Made up for the test: marks, special tokens and accents where words are told apart.
    texts = [
        None, "", " \n ", "Don't! 'tis.s it's 3.14e-5x U.S.A.", "a<|endoftext|>b <|ENDOFTEXT|> c", "J\u030c T\u0308x a=\u0338b",
        "ΑΣ İstanbul ß É déjà ½ 東京。tokyo", "x\ty\r\nz\x00q", "long.Word 7, " * 3000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found: dict[int, list[int]] = {}
    for row in sequence_packing.cut(docs, content, end=1).orderBy("doc_id", "piece").collect():
        ids = found.setdefault(row["doc_id"], [])
        assert row["start"] == len(ids) and row["length"] == len(row["ids"]) // 4 <= sequence_packing.SEQUENCE
        ids += np.frombuffer(row["ids"], "<u4").tolist()
    assert found == {k: [*library.encode(text or "", add_special_tokens=False).ids, 1] for k, text in enumerate(texts)}


def test_packing_is_complete_and_gapless(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(1, 4096)) for i in range(500)]
    packed = sequence_packing.pack(spark.createDataFrame(rows, "doc_id long, length long")).toPandas()
    assert sorted(zip(packed["doc_id"], packed["length"], strict=True)) == rows
    groups = packed.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert groups["length"].sum().max() <= 4096
    assert packed["sequence_id"].nunique() <= 1.03 * sum(n for _, n in rows) / 4096 + 1


def test_languages_are_told_apart(spark):
    texts = {"aa": "der die und nicht ist ein " * 9, "bb": "the and of that with is " * 9}
    profiles = language_profiles.learn_profiles(spark.createDataFrame([(t, k) for k, t in texts.items()], "text string, lang string"))
    frame = spark.createDataFrame([("nicht die",), ("that of",), ("12 !",), (None,)], "text string")
    found = frame.select(language_profiles.predict(F.col("text"), profiles).alias("x")).select("x.*").collect()
    assert [r["lang"] for r in found] == ["aa", "bb", "und", "und"]


def test_fingerprints_follow_the_text(spark, odd_rows):
    rng = random.Random(8)
    base = words(rng, 200)
    rows = [(1, base), (2, base), (3, base + " tail"), (4, words(rng, 200)), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    prints = {r["doc_id"]: r["p"] for r in fingerprints.add_fingerprint(docs, fingerprints.lexicon(docs), "text", "p").collect()}
    assert prints[1] == prints[2] and prints[5] == prints[6] and prints[1] != prints[4]
    assert sum(a == b for a, b in zip(prints[1].split("-"), prints[3].split("-"), strict=True)) >= 12
    assert re.fullmatch("[0-9a-f-]+", prints[5])
    assert fingerprints.add_fingerprint(odd_rows, fingerprints.lexicon(odd_rows), "text", "p").count() == len(ODD)


def test_similar_documents_at_five_words(spark):
    """Near-copies around the limit, among texts that only share a passage."""
    rng = random.Random(11)
    passage, rows = words(rng, 60), []
    for _ in range(40):
        own = words(rng, rng.choice([40, 150])).split()
        rows.append(f"{' '.join(own)} {passage}")
        for changes in (1, 3, 6):
            copy = list(own)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "new"
            rows.append(f"{' '.join(copy)} {passage}")
    sets = [{tuple(text.split()[k:k + 5]) for k in range(len(text.split()) - 4)} for text in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    result = similarity_join.near_duplicates(spark.createDataFrame(list(enumerate(rows)), SCHEMA)).collect()
    assert [row["component_id"] for row in sorted(result)] == group


def test_formats_equal_plain_patterns(spark):
    """Made-up texts of digits and marks against the formats as plain rules."""
    rng = random.Random(12)
    texts = ["".join(rng.choices(["4", "11", "0", "255", ".", "-", " ", "+", "(", ")", "@", "a", "b.c", "4111 1111 1111 1111"], k=25)) for _ in range(300)]

    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    def spans(text: str) -> list[tuple[str, int, int]]:
        rules = {
            "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
            "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
            "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
        }
        return sorted((kind, m.start(), m.end()) for kind, (rule, valid) in rules.items() for m in re.finditer(rule, text) if valid(m[0]))

    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert {row["doc_id"]: sorted((s["kind"], s["start"], s["end"]) for s in row["known"]) for row in found} == {i: spans(t) for i, t in enumerate(texts)}


def test_the_word_after_tells_too(spark):
    """Made-up numbers known by the next word alone; rejected card numbers are never reported."""
    rng = random.Random(13)
    rows = [(i, f"{words(rng, 2)} +1 (555) 010-{i:04d} anytime {words(rng, 2)}") for i in range(120)]
    rows += [(200 + i, f"{words(rng, 2)} (555) 010-{i + 500:04d} anytime {words(rng, 2)}") for i in range(20)]
    rows += [(300 + i, f"{words(rng, 2)} 411111111111{i + 1000} anytime {words(rng, 2)}") for i in range(3)]
    rows += [(400 + i, f"{words(rng, 2)} {i + 100} pages {words(rng, 2)}") for i in range(60)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA)).filter(F.size("learned") > 0).collect()
    assert {row["doc_id"]: [s["value"] for s in row["learned"]] for row in found} == {200 + i: [f"(555) 010-{i + 500:04d}"] for i in range(20)}
