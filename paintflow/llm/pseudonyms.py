"""Format-preserving pseudonyms for personal numbers and dates in texts.

A value that passes the checks of its kind is permuted with a key within the set of valid
values of the same format, by a Feistel network over its two halves. Equal values so get equal
pseudonyms in all documents, different ones different pseudonyms, and nothing has to be
gathered or stored. Everything is a column expression; rows never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV", 22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
IBAN = "|".join(rf"(?:{names})\d\d(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") for n, names in IBAN_COUNTRIES.items())
#: Phone numbers with a country code or an area code in parentheses, and national ones: 3-3-4 digits, or a leading 0.
PHONES = (
    r"(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})|\(\d{3}\))(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    r"(?<![\d.,])(?<!\d-)(?:1[ .-])?[2-9]\d\d[ .-]\d{3}[ .-]\d{4}(?![.-]?\d)",
    r"(?<![\d.,])(?<!\d-)0(?:\d{2,4}[ /-](?:\d{3,4}[ -]\d{3,5}|\d{5,8})|\d(?:[ .-]\d\d){4})(?![.-]?\d)",
)
#: What each kind looks like; earlier ones win where several match.
PATTERNS = {
    "mail address": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "access key": r"(?<![A-Za-z0-9])[0-9a-fA-F]{32,64}(?![A-Za-z0-9])",
    "bank account": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}\d\d)(?:{IBAN})(?![A-Za-z0-9])",
    "phone": "|".join(PHONES),
    "network address": rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)",
    "date": r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?!\d)",
    "social security": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "card": r"(?<!\d)(?:\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})|\d{13,19})(?!\d)",
}
PATTERN = "|".join(PATTERNS.values())
ROUNDS = 10
#: Steps of a permutation that is repeated until its value is valid again; each fails in under 12 % of cases.
WALK = 24
#: Dates from 1900 to 2099, and two factors whose product is just above their number.
FIRST_DAY, N_DAYS, DAY_SIDES = "1900-01-01", 73049, (271, 270)

Step = Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _feistel(a: Column, b: Column, sizes: tuple[Column, Column], secret: Column) -> Column:
    """Struct (a, b) after a keyed permutation of all pairs with a < sizes[0] and b < sizes[1]."""

    def mask(i: Column, other: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", secret, i.cast("string"), other.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size

    def turn(state: Column, i: Column) -> Column:
        new_a = F.when(i % 2 == 0, (state["a"] + mask(i, state["b"], sizes[0])) % sizes[0]).otherwise(state["a"])
        new_b = F.when(i % 2 == 1, (state["b"] + mask(i, state["a"], sizes[1])) % sizes[1]).otherwise(state["b"])
        return F.struct(new_a.alias("a"), new_b.alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.struct(a.cast("long").alias("a"), b.cast("long").alias("b")), turn)


def _power_of_ten(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def permute_digits(digits: Column, secret: Column) -> Column:
    """Another string of as many digits (2 to 36), one to one."""
    n, left = F.length(digits), F.floor(F.length(digits) / 2).cast("int")
    sizes = (_power_of_ten(left), _power_of_ten(n - left))
    halves = F.substring(digits, F.lit(1), left), F.substring(digits, left + 1, n - left)
    moved = _feistel(*halves, sizes, F.concat_ws("|", secret, n.cast("string")))
    return F.aggregate(F.array(moved), F.lit(""), lambda _, x: F.concat(F.lpad(x["a"].cast("string"), left, "0"), F.lpad(x["b"].cast("string"), n - left, "0")))


def _walk(value: Column, step: Step, valid: Step) -> Column:
    """`step` applied until the value is valid, which keeps it one to one on valid values."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), step(value), lambda x, _: F.when(valid(x), x).otherwise(step(x)))


def _filled(mask: Column, digits: Column) -> Column:
    """`mask` with its digits replaced in order by `digits`."""

    def place(i: Column) -> Column:
        own = F.substring(mask, i, F.lit(1))
        return F.when(own.rlike("[0-9]"), F.substring(digits, F.length(_digits(F.substring(mask, F.lit(1), i))), F.lit(1))).otherwise(own)

    return F.concat_ws("", F.transform(F.sequence(F.lit(1), F.length(mask)), place))


def luhn_sum(digits: Column) -> Column:
    """Luhn checksum modulo 10; 0 for a valid number."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        return total + F.when((n - i) % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add) % 10


def _card(value: Column, secret: Column) -> Column:
    """Keeps the first digit and a valid checksum; numbers with a wrong checksum stay as they are."""
    digits = _digits(value)
    n = F.length(digits)
    body = F.concat(F.substring(digits, 1, 1), permute_digits(F.substring(digits, F.lit(2), n - 2), secret))
    checked = F.aggregate(F.array(body), F.lit(""), lambda _, x: F.concat(x, ((10 - luhn_sum(F.concat(x, F.lit("0")))) % 10).cast("string")))
    return F.when(luhn_sum(digits) == 0, _filled(value, checked)).otherwise(value)


def _remainder(iban: Column) -> Column:
    """Of an IBAN without spaces by 97; 1 for a valid one."""
    turned = F.concat(F.substring(iban, F.lit(5), F.length(iban)), F.substring(iban, 1, 4))

    def add(total: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code < 65, total * 10 + code - 48).otherwise(total * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(iban)), F.lit(0), add)


def _bank_account(value: Column, secret: Column) -> Column:
    """Keeps the country, all letters and a valid checksum; numbers with a wrong checksum stay as they are."""
    iban, digits = F.replace(value, F.lit(" "), F.lit("")), _digits(value)
    moved = permute_digits(F.substring(digits, F.lit(3), F.length(digits) - 2), F.concat_ws("|", secret, F.regexp_replace(iban, "[0-9]", "0")))

    def checked(_: Column, x: Column) -> Column:
        return F.concat(F.lpad((98 - _remainder(_filled(iban, F.concat(F.lit("00"), x)))).cast("string"), 2, "0"), x)

    new = F.aggregate(F.array(moved), F.lit(""), checked)
    return F.when((F.length(digits) > 3) & (_remainder(iban) == 1), _filled(value, new)).otherwise(value)


def _phone(value: Column, secret: Column) -> Column:
    """Keeps the country code's first digits, or the first digit of a national number."""
    digits = _digits(value)
    kept = F.when(value.startswith("("), 0).when(value.rlike(r"^(?:\+1|[02-9])"), 1).otherwise(2)
    return _filled(value, F.concat(F.substring(digits, F.lit(1), kept), permute_digits(F.substring(digits, kept + 1, F.length(digits) - kept), secret)))


def _social_security(value: Column, secret: Column) -> Column:
    valid = lambda x: ~x.rlike("^(000|666|9)|^.{3}00|0000$")
    digits = _digits(value)
    return F.when(valid(digits), _filled(value, _walk(digits, lambda x: permute_digits(x, secret), valid))).otherwise(value)


def _network_address(value: Column, secret: Column) -> Column:
    part = lambda i: F.split(value, r"\.")[i].cast("int")
    size = F.lit(1 << 16).cast("long")
    moved = _feistel(part(0) * 256 + part(1), part(2) * 256 + part(3), (size, size), secret)
    octets = lambda x: F.concat_ws(".", *(F.floor(x[side] / 256).cast("string") if high else (x[side] % 256).cast("string") for side in "ab" for high in (1, 0)))
    return F.aggregate(F.array(moved), F.lit(""), lambda _, x: octets(x))


def _date(value: Column, secret: Column) -> Column:
    """Another date from 1900 to 2099 in the same layout; what is no such date stays."""
    first, sides = F.to_date(F.lit(FIRST_DAY)), tuple(F.lit(size).cast("long") for size in DAY_SIDES)

    def step(day: Column) -> Column:
        moved = _feistel(F.floor(day / DAY_SIDES[1]), day % DAY_SIDES[1], sides, secret)
        return F.aggregate(F.array(moved), F.lit(0).cast("long"), lambda _, x: x["a"] * DAY_SIDES[1] + x["b"])

    result = value
    for layout, shape in (("dd/MM/yyyy", "/"), ("MM/dd/yyyy", "/"), ("dd.MM.yyyy", "."), ("yyyy-MM-dd", "-")):
        day = F.datediff(F.to_date(F.try_to_timestamp(value, F.lit(layout))), first).cast("long")
        moved = F.date_format(F.date_add(first, _walk(day, step, lambda x: x < N_DAYS).cast("int")), layout)
        result = F.when(value.contains(shape) & day.between(0, N_DAYS - 1), moved).otherwise(result)
    return result


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of `PATTERN`; the value itself if it fails its kind's checks.

    Mail addresses and access keys are no numbers; they get a keyed hash in their place.
    """
    kind = lambda name: value.rlike(f"^(?:{PATTERNS[name]})$")
    secret = lambda name: F.lit(f"{key}|{name}")
    hashed = lambda name: F.sha2(F.concat_ws("|", secret(name), F.lower(value)), 256)
    token = F.substring(hashed("access key"), F.lit(1), F.length(value))
    return (
        F.when(value.contains("@"), F.concat(F.lit("user-"), F.substring(hashed("mail address"), 1, 16), F.lit("@example.com")))
        .when(kind("access key"), F.when(value == F.upper(value), F.upper(token)).otherwise(token))
        .when(kind("bank account"), _bank_account(value, secret("bank account")))
        .when(kind("phone"), _phone(value, secret("phone")))
        .when(kind("network address"), _network_address(value, secret("network address")))
        .when(kind("date"), _date(value, secret("date")))
        .when(kind("social security"), _social_security(value, secret("social security")))
        .otherwise(_card(value, secret("card")))
    )


def pseudonymize(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """`docs` with personal values in `text_column` replaced, and `n_replaced`, their number.

    Covers card numbers (Luhn), IBANs, social security numbers, IPv4 addresses, dates, mail
    addresses, access keys of 32 to 64 hexadecimal digits, and phone numbers with a country code,
    an area code in parentheses, a leading 0, or digits in groups of 3-3-4. Null texts stay null with
    0 replaced; other text, order, columns and repeated rows are kept. A column of `docs` that is
    already named `n_replaced` is replaced.
    """
    text = F.col(text_column)
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))).otherwise(F.array().cast("array<string>"))
    marked = docs.withColumn("__found", found)
    marked = marked.withColumn("__new", F.transform("__found", lambda value: pseudonym(value, key)))
    between = F.split(text, PATTERN, -1)
    joined = F.concat_ws("", F.zip_with(between, "__new", lambda plain, new: F.concat(plain, F.coalesce(new, F.lit("")))))
    changed = F.size(F.filter(F.arrays_zip("__found", "__new"), lambda pair: pair["__found"] != pair["__new"]))
    replaced = F.when(F.size("__found") > 0, joined).otherwise(text)
    count = F.when(text.isNull(), 0).otherwise(changed)
    return marked.withColumns({text_column: replaced, "n_replaced": count}).drop("__found", "__new")
