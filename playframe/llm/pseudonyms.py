"""Replace personal data by pseudonyms of the same format, with built-in functions only.

A value is permuted within its own format by a keyed Feistel network: a card number
becomes another valid card number, a date another date.  Equal values get equal
pseudonyms in every document, different ones stay different, and without the key nobody
can go back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.llm.storage import persisted

BEGIN = r"(?<![\w.+@])"
#: A time may follow a date directly, as in 2021-02-28T10:00.
END = r"(?:(?=T[0-9]{2})|(?![\w@]|[.-][0-9]))"
#: Formats of personal data, tried in this order at each place of a text.
FORMATS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])",
    "date": r"(?:1[6-9]|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-3][0-9]\.[01][0-9]\.(?:1[6-9]|20)[0-9]{2}|[0-3][0-9]/[0-3][0-9]/(?:1[6-9]|20)[0-9]{2}|(?:1[6-9]|20)[0-9]{2}/[01][0-9]/[0-3][0-9]",
    "phone": r"(?:\+?[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|\+[0-9]{1,3}(?:[ .-][0-9]{2,4}){3}|\+[0-9]{1,3}[ .-][0-9]{2,5}[ .-][0-9]{5,8}|\+[0-9]{8,15}",
    "social": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
}
#: Cards in any grouping; a number before a date or phone number is not joined with it.
FORMATS["card"] = rf"[0-9](?:[0-9]|[ -](?!(?:{'|'.join(FORMATS.values())}){END})[0-9]){{12,18}}"
ANY = f"{BEGIN}(?:{'|'.join(FORMATS.values())}){END}"
#: Cards as they are usually written can have other numbers beside them, such as an expiry date, a code or an amount.
USUAL_CARD = r"[0-9]{13,19}|[0-9]{4}(?: [0-9]{4}){3}|[0-9]{4}(?:-[0-9]{4}){3}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{4,5}"
CARD_END = r"(?!\w|\.[0-9]|[\w.%+-]*@)"
#: Every place where one could start.  Beside another four digits only an issuer's first digits count, or lists of years would hold cards.
CARD_PLACES = rf"{BEGIN}(?:(?=[3-6]|2[2-7])|(?<![0-9]{{4}}[ -])(?![0-9]{{4}}(?:[ -][0-9]{{4}}){{4}}))(?=({USUAL_CARD}){CARD_END})"
#: How dates are written; with slashes, the day comes first only where it cannot be a month.
DATE_FORMATS = {
    "yyyy-MM-dd": r"^[0-9]{4}-",
    "yyyy/MM/dd": r"^[0-9]{4}/",
    "dd.MM.yyyy": r"\.",
    "MM/dd/yyyy": r"^[01][0-9]/(?<!1[3-9]/)",
    "dd/MM/yyyy": r"^(?:1[3-9]|[23][0-9])/",
}
LAST_MONTH = 12
#: Each try ends with a day beyond the twelfth in three of five cases, so none is left after so many.
TRIES = 64
ROUNDS = 8


def _random(key: Column, kind: str, turn: Column, value: Column) -> Column:
    """A keyed random number under 2^60 for a value."""
    digest = F.sha2(F.concat_ws("|", key, F.lit(kind), turn.cast("string"), value.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _permuted(key: Column, kind: str, high: Column, low: Column, highs: Column, lows: Column) -> Column:
    """Keyed permutation of the numbers ``(high, low)`` below ``(highs, lows)``."""
    pair = lambda a, b: F.struct(a.cast("long").alias("high"), b.cast("long").alias("low"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        pair(high, low),
        lambda s, i: F.when(i % 2 == 1, pair((s["high"] + _random(key, kind, i, s["low"])) % highs, s["low"])).otherwise(
            pair(s["high"], (s["low"] + _random(key, kind, i, s["high"])) % lows)
        ),
    )


def _digits_permuted(key: Column, kind: str, digits: Column) -> Column:
    """Keyed permutation of digit strings of one length, up to 18 digits."""
    half, n = F.floor(F.length(digits) / 2).cast("int"), F.length(digits)
    power = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    new = _permuted(key, kind, F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n), power(half), power(n - half))
    return F.concat(F.lpad(new["high"].cast("string"), half, "0"), F.lpad(new["low"].cast("string"), n - half, "0"))


def _laid_out(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order."""
    between = F.split(value, "[0-9]", -1)
    return F.array_join(F.transform(between, lambda part, i: F.concat(part, F.substring(digits, i + 1, F.lit(1)))), "")


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum of a digit string; ``doubled`` is 1 if its last digit counts once, 0 if it counts twice."""
    of = lambda c, i: F.when(i % 2 == doubled, c * 2 - F.when(c > 4, 9).otherwise(0)).otherwise(c)
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: of(c.cast("int"), i))
    return F.aggregate(each, F.lit(0), lambda total, x: (total + F.coalesce(x, F.lit(0))).cast("int"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(key: Column, value: Column) -> Column:
    digits = _digits(value)
    body = _digits_permuted(key, "card", F.substring(digits, F.lit(1), F.length(digits) - 1))
    new = F.transform(F.array(body), lambda b: F.concat(b, ((10 - luhn_sum(b, 0) % 10) % 10).cast("string")))[0]
    return F.when(luhn_sum(digits, 1) % 10 == 0, _laid_out(value, new)).otherwise(value)


def _phone(key: Column, value: Column, kind: str = "phone") -> Column:
    """The last ten digits change, so a number keeps its pseudonym with and without a country code."""
    digits = _digits(value)
    own = F.greatest(F.lit(0), F.length(digits) - 10)
    return _laid_out(value, F.concat(F.substring(digits, F.lit(1), own), _digits_permuted(key, kind, F.substring(digits, own + 1, F.lit(10)))))


def _ip(key: Column, value: Column) -> Column:
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    new = _permuted(key, "ip", part[0] * 256 + part[1], part[2] * 256 + part[3], F.lit(65536), F.lit(65536))
    octets = lambda n: F.array_join(F.array(F.floor(n / 256).cast("string"), (n % 256).cast("string")), ".")
    return F.transform(F.array(new), lambda n: F.concat(octets(n["high"]), F.lit("."), octets(n["low"])))[0]


def _moved_day(key: Column, day: Column) -> Column:
    """Another day of the same century; 36,525 days are 75 x 487, and 36,524 are 92 x 397."""
    first = F.make_date((F.floor(F.year(day) / 100) * 100).cast("int"), F.lit(1), F.lit(1))
    leap = F.year(first) % 400 == 0
    highs, lows = F.when(leap, 75).otherwise(92), F.when(leap, 487).otherwise(397)
    past = F.datediff(day, first)
    new = _permuted(key, "date", F.floor(past / lows), past % lows, highs, lows)
    return F.date_add(first, (new["high"] * lows + new["low"]).cast("int"))


def _date(key: Column, value: Column) -> Column:
    """A day-first date with slashes moves on until its day is no month again, so no two dates become one."""
    out = value
    for layout, pattern in DATE_FORMATS.items():
        day = F.try_to_timestamp(value, F.lit(layout)).cast("date")
        moved = _moved_day(key, day)
        if layout == "dd/MM/yyyy":
            moved = F.aggregate(F.sequence(F.lit(1), F.lit(TRIES)), moved, lambda d, _: F.when(F.day(d) > LAST_MONTH, d).otherwise(_moved_day(key, d)))
        out = F.when(value.rlike(pattern), F.coalesce(F.date_format(moved, layout), value)).otherwise(out)
    return out


def iban_rest(text: Column) -> Column:
    """Remainder modulo 97 of letters and digits read as one number, A counting as 10 and Z as 35."""
    number = lambda c: F.when(c.between("0", "9"), F.ascii(c) - ord("0")).otherwise(F.ascii(c) - ord("A") + 10)
    add = lambda total, c: ((total * F.when(c.between("0", "9"), 10).otherwise(100) + number(c)) % 97).cast("int")
    return F.aggregate(F.split(F.replace(text, F.lit(" "), F.lit("")), ""), F.lit(0), lambda total, c: F.when(c == "", total).otherwise(add(total, c)))


def _iban(key: Column, value: Column) -> Column:
    """Country and letters stay, the last 18 digits of the account change, and the check digits follow."""
    country, body = F.substring(value, 1, 2), F.substring(value, F.lit(5), F.length(value))
    digits = _digits(body)
    own = F.greatest(F.lit(0), F.length(digits) - 18)
    new = _laid_out(body, F.concat(F.substring(digits, F.lit(1), own), _digits_permuted(key, "iban", F.substring(digits, own + 1, F.lit(18)))))
    whole = F.transform(F.array(new), lambda n: F.concat(country, F.lpad((98 - iban_rest(F.concat(n, country, F.lit("00")))).cast("string"), 2, "0"), n))[0]
    return F.when(iban_rest(F.concat(body, F.substring(value, 1, 4))) == 1, whole).otherwise(value)


def _shifted(key: Column, turn: Column, text: Column, other: Column) -> Column:
    """Letters and digits of ``text`` moved within their kind by amounts that ``other`` and the key decide."""
    noise = F.sha2(F.concat_ws("|", key, F.lit("email"), turn.cast("string"), other), 512)

    def moved(c: Column, i: Column) -> Column:
        by = F.conv(F.substring(noise, 2 * (i % 63) + 1, F.lit(3)), 16, 10).cast("int")
        ring = lambda first, size: F.char(F.lit(ord(first)) + (F.ascii(c) - ord(first) + by) % size)
        return F.when(c.between("0", "9"), ring("0", 10)).when(c.between("a", "z"), ring("a", 26)).when(c.between("A", "Z"), ring("A", 26)).otherwise(c)

    return F.array_join(F.transform(F.split(text, ""), moved), "")


def _email(key: Column, value: Column) -> Column:
    """The name before the ``@`` changes letter by letter; the domain stays."""
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    half = F.floor(F.length(name) / 2).cast("int")
    start = F.struct(F.substring(name, F.lit(1), half).alias("a"), F.substring(name, half + 1, F.length(name)).alias("b"))
    new = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, i: F.struct(s["b"].alias("a"), _shifted(key, i, s["a"], s["b"]).alias("b"))
    )
    return F.concat(F.transform(F.array(new), lambda n: F.concat(n["a"], n["b"]))[0], F.lit("@"), domain)


def pseudonym(key: Column, value: Column) -> Column:
    """The pseudonym of one value; a value that fails its format's check stays as it is."""
    whole = lambda kind: value.rlike(f"^(?:{FORMATS[kind]})$")
    return (
        F.when(F.contains(value, F.lit("@")), _email(key, value))
        .when(whole("ip"), _ip(key, value))
        .when(whole("date"), _date(key, value))
        .when(whole("phone"), _phone(key, value))
        .when(whole("social"), _phone(key, value, "social"))
        .when(whole("iban"), _iban(key, value))
        .otherwise(_card(key, value))
    )


def _replaced(text: Column, pattern: Column, new: Callable[[Column], Column], rest: Callable[[Column], Column] = lambda part: part) -> Column:
    """``text`` with ``new`` of each match of ``pattern`` and ``rest`` of what stands between them."""
    values = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), new)
    return F.array_join(F.zip_with(F.split(text, pattern, -1), values, lambda part, value: F.concat(rest(part), F.coalesce(value, F.lit("")))), "")


def random_key(spark: SparkSession) -> DataFrame:
    """A new key in a stored table, drawn where it is written, so no query plan or log holds it."""
    return persisted(spark.range(1).select(F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID")).alias("key")), "key")


def pseudonymized(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs``, all columns, with the personal data in ``text`` replaced.

    ``keys`` is a table of one row and one column, the secret key.  It is read when the job runs
    and stays out of its plan.

    Covers e-mail addresses, IP addresses, dates, phone and social security numbers, and
    card and bank account numbers (IBAN) with valid check digits.  Texts keep their length, null
    and empty texts and those without personal data stay as they are, and repeated rows stay
    repeated.
    """
    name, taken = "key", {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    text, key = F.col("text").cast("string"), F.col(name)
    others = lambda part: F.when(part.rlike(ANY), _replaced(part, F.lit(ANY), lambda value: pseudonym(key, value))).otherwise(part)
    valid = F.filter(F.regexp_extract_all(text, F.lit(CARD_PLACES), F.lit(1)), lambda value: luhn_sum(_digits(value), 1) % 10 == 0)
    cards = F.concat(F.lit(f"{BEGIN}(?:"), F.when(F.size(valid) > 0, F.array_join(valid, "|")).otherwise("(?!)"), F.lit(f"){CARD_END}"))
    new = F.transform(F.array(cards), lambda pattern: _replaced(text, pattern, lambda value: _card(key, value), others))[0]
    return docs.withColumn(name, F.coalesce(keys.scalar(), F.raise_error(F.lit("the table of keys is empty")))).withColumn("text", F.when(text.rlike("[0-9@]"), new).otherwise(text)).drop(name)
