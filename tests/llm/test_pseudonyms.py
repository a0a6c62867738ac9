"""Pseudonyms keep formats, checks and links. All personal data here is made up for the test."""

from __future__ import annotations

import datetime
import re
import time

from pyspark.sql import functions as F

from paintflow.llm.pseudonyms import _feistel, permute_digits, pseudonymize


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def replace(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [(r.text, r.n_replaced) for r in pseudonymize(docs, "key").orderBy("doc_id").collect()]


def test_permutations_are_one_to_one(spark):
    digits = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d")).select(permute_digits(F.col("d"), F.lit("k")).alias("p"))
    assert {r.p for r in digits.collect()} == {f"{i:03}" for i in range(1000)}
    sizes = F.lit(7).cast("long"), F.lit(11).cast("long")
    pairs = spark.range(77).select(_feistel(F.floor(F.col("id") / 11), F.col("id") % 11, sizes, F.lit("k")).alias("p"))
    assert {tuple(r.p) for r in pairs.collect()} == {(a, b) for a in range(7) for b in range(11)}


def test_values_keep_their_format_and_checks(spark):
    values = {
        "4111111111111111": r"4\d{15}",
        "4111 1111 1111 1111": r"4\d{3} \d{4} \d{4} \d{4}",
        "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}",
        "97.51.17.173": r"\d{1,3}(\.\d{1,3}){3}",
        "2021-02-28": r"\d{4}-\d\d-\d\d",
        "31.12.1999": r"\d\d\.\d\d\.\d{4}",
        "123-45-6789": r"\d{3}-\d\d-\d{4}",
        "ann.34@mail7.example.com": r"user-[0-9a-f]{16}@example\.com",
        "9233A8ECF7C5B09FE5949719B6B82BC439E9329B": r"[0-9A-F]{40}",
    }
    new = [text for text, _ in replace(spark, *(f"é {v}!! und {v}." for v in values))]
    for (old, shape), text in zip(values.items(), new, strict=True):
        first, second = re.fullmatch(r"é (.*)!! und (.*)\.", text).groups()
        assert first == second != old and re.fullmatch(shape, first), (old, text)
    assert all(luhn(re.search(r"4[\d ]+\d", text)[0]) for text in new[:2])
    assert re.sub(r"\D", "", new[0]) == re.sub(r"\D", "", new[1])
    assert all(int(x) < 256 for x in re.findall(r"\d+", new[3]))
    datetime.date.fromisoformat(re.search(r"\d{4}-\d\d-\d\d", new[4])[0])


def test_other_text_is_untouched(spark):
    texts = ["", "4111111111111112 is no card", "version 3.0", "on 2021-02-30", "1.2.3.4.5", "a @ b", "000-12-3456", "x" * 200_000 + " 3,000"]
    assert replace(spark, None, *texts) == [(None, 0), *((t, 0) for t in texts)]
    docs = spark.createDataFrame([(1, "a"), (1, "a")], "n_replaced long, text string")
    assert sorted(pseudonymize(docs, "k").columns) == ["n_replaced", "text"]
    assert pseudonymize(docs, "k").count() == 2 and pseudonymize(docs.limit(0), "k").count() == 0


def test_neighbouring_values_are_all_replaced(spark):
    ((text, n),) = replace(spark, "4111111111111111 4242424242424242\n97.51.17.173, 97.51.17.173")
    assert n == 4 and text != "" and "\n" in text
    assert all(old not in text for old in ("4111111111111111", "4242424242424242", "97.51.17.173"))


def test_national_phones_grouped_cards_and_bank_accounts(spark):
    values = {
        "555-123-4567": r"5\d\d-\d{3}-\d{4}",
        "1 555.123.4567": r"1 5\d\d\.\d{3}\.\d{4}",
        "030 1234567": r"0\d\d \d{7}",
        "020 7946 0958": r"0\d\d \d{4} \d{4}",
        "01 23 45 67 89": r"0\d( \d\d){4}",
        "3782-822463-10005": r"3\d{3}-\d{6}-\d{5}",
        "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
        "DE89370400440532013000": r"DE\d{20}",
        "GB29 NWBK 6016 1331 9268 19": r"GB\d\d NWBK( \d{4}){3} \d\d",
        "AT61 1904 3002 3457 3201": r"AT\d\d( \d{4}){4}",
    }
    found = replace(spark, *(f"call {value} NOW" for value in values))
    new = [text.removeprefix("call ").removesuffix(" NOW") for text, _ in found]
    assert all(n == 1 and text != old and re.fullmatch(shape, text) for (old, shape), text, (_, n) in zip(values.items(), new, found, strict=True)), new
    assert luhn(new[5]) and new[6].replace(" ", "") == new[7]
    accounts = [text.replace(" ", "") for text in new[6:]]
    assert all(int("".join(str(int(c, 36)) for c in x[4:] + x[:4])) % 97 == 1 for x in accounts)
    wrong = ["DE88 3704 0044 0532 0130 00", "3782-822463-10006", "0.001 200 300"]
    assert replace(spark, *wrong) == [(text, 0) for text in wrong]


def test_time_grows_with_the_length_of_a_text(spark):
    """A made-up log of 100,000 mail addresses."""
    text = "\n".join(f"login of user{i % 5000}@mail.example" for i in range(100_000))
    started = time.monotonic()
    ((new, n),) = replace(spark, text)
    pseudonyms = re.findall(r"^login of (\S+@example.com)$", new, re.MULTILINE)
    assert n == len(pseudonyms) == 100_000 and len(set(pseudonyms)) == 5000
    assert time.monotonic() - started < 60
