"""Format-preserving pseudonyms for personal data in text.

Finds e-mail addresses, payment card numbers, phone numbers, social security
numbers, IPv4 addresses and dates, checks that each is valid (card check
digit, octets up to 255, existing days), and replaces it by another valid
value of the same format. The replacement is a keyed Feistel permutation of
the bare value, put back into the layout that the text has. So equal values
get equal pseudonyms in every document and layout, different values stay
different, and nothing can be reversed without the key. Everything is built
from Spark SQL functions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: How the key stands in a plan.
SECRET = "<secret {}>"

#: Days of the 400-year Gregorian cycle, as two factors: 189 * 773 = 146097.
CYCLE = (189, 773)
FIRST_DAY = "1800-01-01"

#: Permutations tried until a result is valid; 4 in 10 are at least, so all but one in 10**14 values end earlier.
TRIES = 64

#: Dates that start with the year, and dates that end with it.
YEAR_FIRST = r"\d{4}-\d{1,2}-\d{1,2}|\d{4}/\d{1,2}/\d{1,2}"
YEAR_LAST = r"\d{1,2}\.\d{1,2}\.\d{4}|\d{1,2}/\d{1,2}/\d{4}"
ADDRESS = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
#: Ten digits with or without a country code, or a + and 8 to 15 digits in any grouping.
PHONE = (
    r"(?:\+\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?|(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-]))\d{3}[ .-]?\d{4}"
    r"|\+\d(?:[ ./-]?\(?\d\)?){7,14}"
)
#: Country codes of one and two digits; all others have three.
COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
SECURITY = r"\d{3}-\d{2}-\d{4}"
NO_SECURITY = r"^(?:000|666|9)|^...00|0000$"
CARD = r"\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19}"
#: Possessive, and only from the start of a word, so a long word is read once.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
NUMBERS = "|".join(f"(?:{p})" for p in (CARD, YEAR_FIRST, YEAR_LAST, ADDRESS, SECURITY, PHONE))
PERSONAL = rf"{EMAIL}|(?=[\d+(])(?<![\d+])(?<!\d[.-])(?:{NUMBERS})(?![.-]?\d)"


def _amount(key: str, *parts: Column | str) -> Column:
    """A number from 0 to 2**48 - 1 that depends on the key and the parts."""
    said = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") if isinstance(p, Column) else F.lit(p) for p in parts]), 256)
    return F.conv(F.substring(said, 1, 12), 16, 10).cast("long")


def permute_text(value: Column, key: str) -> Column:
    """Permute a string within its layout: digits stay digits, ASCII letters
    keep their case, all other characters stay as they are.

    Feistel rounds over the two halves: each round moves the characters of one
    half by amounts that depend on the other half.
    """

    def moved(half: Column, other: Column, turn: Column) -> Column:
        def one(c: Column, place: Column) -> Column:
            by = _amount(key, turn, place, other)
            move = lambda first, n: F.char(F.lit(first) + F.pmod(F.ascii(c) - first + by, F.lit(n)))
            return (
                F.when(c.between("0", "9"), move(48, 10))
                .when(c.between("a", "z"), move(97, 26))
                .when(c.between("A", "Z"), move(65, 26))
                .otherwise(c)
            )

        return F.array_join(F.transform(F.split(half, ""), one), "")

    size = F.length(value)
    half = F.floor(size / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("l"), F.substring(value, half + 1, size).alias("r"))
    turns = F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(
        turns,
        start,
        lambda s, turn: F.struct(s["r"].alias("l"), moved(s["l"], s["r"], turn).alias("r")),
        lambda s: F.concat(s["l"], s["r"]),
    )


def _permute_pair(a: Column, b: Column, sizes: tuple[int, int], key: str, finish) -> Column:
    """Permute the pairs (a, b) with a < sizes[0] and b < sizes[1]; ``finish`` makes the result of the pair."""
    turns = F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(
        turns,
        F.struct(a.cast("long").alias("a"), b.cast("long").alias("b")),
        lambda s, turn: F.when(
            turn % 2 == 1,
            F.struct(F.pmod(s["a"] + _amount(key, turn, s["b"]), F.lit(sizes[0])).alias("a"), s["b"].alias("b")),
        ).otherwise(
            F.struct(s["a"].alias("a"), F.pmod(s["b"] + _amount(key, turn, s["a"]), F.lit(sizes[1])).alias("b"))
        ),
        lambda s: finish(s["a"], s["b"]),
    )


def _luhn(digits: Column, doubled: int) -> Column:
    """Sum of the digits from the right, every second one doubled from place ``doubled`` on."""
    values = F.transform(
        F.split(F.reverse(digits), ""),
        lambda c, i: F.when(i % 2 == doubled, (F.ascii(c) - 48) * 2 - F.when(c > "4", 9).otherwise(0)).otherwise(
            F.ascii(c) - 48
        ),
    )
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _laid_out(digits: Column, value: Column) -> Column:
    """``value`` with its digits replaced by ``digits``, in order."""
    text = lambda out, rest: F.struct(out.alias("out"), rest.alias("rest"))
    return F.aggregate(
        F.split(value, ""),
        text(F.lit(""), digits),
        lambda s, c: F.when(c.between("0", "9"), text(F.concat(s["out"], F.substring(s["rest"], 1, 1)), F.substring(s["rest"], F.lit(2), F.length(s["rest"])))).otherwise(
            text(F.concat(s["out"], c), s["rest"])
        ),
        lambda s: s["out"],
    )


def _until(valid, start: Column, permuted) -> Column:
    """``start`` permuted once or more, until ``valid``. If ``start`` is valid
    itself, different values still lead to different ones."""
    return F.aggregate(F.sequence(F.lit(2), F.lit(TRIES)), permuted(start), lambda s, _: F.when(valid(s), s).otherwise(permuted(s)))


def _given(value: Column, then) -> Column:
    """``then`` of a value that is computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _card(value: Column, key: str) -> Column:
    """A permuted card number with a right check digit; not a card: null."""
    payload = lambda digits: permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    checked = lambda p: F.concat(p, F.pmod(-_luhn(p, 0), F.lit(10)).cast("string"))
    new = lambda digits: F.when(_luhn(digits, 1) % 10 == 0, _laid_out(_given(payload(digits), checked), value))
    return _given(_digits(value), new)


def _security(value: Column, key: str) -> Column:
    """A permuted social security number; one that is never issued: null."""
    valid = lambda digits: ~digits.rlike(NO_SECURITY)
    permuted = lambda digits: permute_text(digits, key)
    return _given(_digits(value), lambda digits: F.when(valid(digits), _laid_out(_until(valid, digits, permuted), value)))


def _phone(value: Column, key: str) -> Column:
    """A phone number permuted but for its country code, which may be missing."""
    # A 1 before ten digits is a country code, with or without a +.
    country = lambda digits: F.when(value.startswith("+"), F.regexp_extract(digits, COUNTRY, 0)).otherwise(F.regexp_extract(digits, r"^1(?=\d{10}$)", 0))
    number = _given(_digits(value), lambda digits: F.struct(country(digits).alias("country"), digits.alias("digits")))
    own = lambda n: F.substring(n["digits"], F.length(n["country"]) + 1, F.length(n["digits"]))
    return _laid_out(_given(number, lambda n: F.concat(n["country"], permute_text(own(n), key))), value)


def _date(value: Column, key: str) -> Column:
    """A permuted date between 1800 and 2199 in the same layout; no such day: null.

    Days up to the 12th give such days, and later ones later ones. So a
    slashed date reads the same way, day first or month first, before and after.
    """
    since = F.lit(FIRST_DAY).cast("date")
    # The places of year, month and day in the text.
    order = lambda n: (
        F.when(value.rlike("^....[-/]"), F.array(F.lit(0), F.lit(1), F.lit(2)))
        .when(value.contains(".") | (n[0] > 12), F.array(F.lit(2), F.lit(1), F.lit(0)))
        .otherwise(F.array(F.lit(2), F.lit(0), F.lit(1)))
    )
    numbers = F.transform(F.split(value, r"\D"), lambda n: n.cast("int"))
    read = _given(numbers, lambda n: _given(order(n), lambda o: F.struct(o.alias("order"), n[o[0]].alias("y"), n[o[1]].alias("m"), n[o[2]].alias("d"))))
    exists = lambda t: F.when(
        t["y"].between(1800, 2199) & t["m"].between(1, 12) & (t["d"] >= 1), t["d"] <= F.dayofmonth(F.last_day(F.make_date(t["y"], t["m"], F.lit(1))))
    ).otherwise(False)
    permuted = lambda n: _permute_pair(F.floor(n / CYCLE[1]), n % CYCLE[1], CYCLE, key, lambda a, b: a * CYCLE[1] + b)

    def changed(t: Column) -> Column:
        late = lambda n: F.dayofmonth(F.date_add(since, n.cast("int"))) > 12
        number = F.datediff(F.make_date(t["y"], t["m"], t["d"]), since).cast("long")
        return F.date_add(since, _given(number, lambda n: _until(lambda s: late(s) == (t["d"] > 12), n, permuted)).cast("int"))

    def written(new: Column, t: Column) -> Column:
        width = F.when(value.rlike(r"(?:^|\D)\d(?:\D|$)"), 1).otherwise(2)  # 1/2/2020 or 01/02/2020
        padded = F.transform(F.array(F.year(new), F.month(new), F.dayofmonth(new)), lambda n: F.lpad(n.cast("string"), F.greatest(width, F.length(n.cast("string"))), "0"))
        return F.array_join(F.transform(F.array(F.lit(0), F.lit(1), F.lit(2)), lambda i: padded[F.array_position(t["order"], i).cast("int") - 1]), "|")

    new = _given(read, lambda t: F.when(exists(t), _given(changed(t), lambda day: written(day, t))))
    return F.replace(new, F.lit("|"), F.regexp_extract(value, r"\D", 0))


def _address(value: Column, key: str) -> Column:
    """A permuted IPv4 address; an octet over 255: null."""
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
    written = lambda a, b: F.concat_ws(
        ".", *[x.cast("string") for x in (F.floor(a / 256), a % 256, F.floor(b / 256), b % 256)]
    )
    pair = _permute_pair(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (65536, 65536), key, written)
    return F.when(F.forall(octets, lambda o: o <= 255), pair)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that PERSONAL found; null if it is not valid."""
    is_a = lambda pattern: value.rlike(f"^(?:{pattern})$")
    local = F.substring_index(value, "@", 1)
    return (
        F.when(value.contains("@"), F.concat(permute_text(local, key), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(is_a(YEAR_FIRST) | is_a(YEAR_LAST), _date(value, key))
        .when(is_a(ADDRESS), _address(value, key))
        .when(is_a(CARD), _card(value, key))
        .when(is_a(SECURITY), _security(value, key))
        .otherwise(_phone(value, key))
    )


def pseudonymize(docs: DataFrame, key: str, counted: str = "n_replaced") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the column
    ``counted``, how many values were.

    Numbers that fail their check stay. In an e-mail address the part before
    the @ changes. A slashed date counts as month first unless only day first
    is possible. A null text stays null with no value replaced; an empty text
    stays empty. All other columns and all rows are kept as they are. Raises
    if ``key`` is empty or ``docs`` already has the column ``counted``.

    The key enters the plan in a form that Spark blanks out when it prints
    plans or logs them.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    if counted in docs.columns:
        raise ValueError(f"the documents already have a column {counted}")
    docs.sparkSession.conf.set("spark.sql.redaction.string.regex", SECRET.format("[0-9a-f]{64}"))
    key = SECRET.format(hashlib.sha256(key.encode()).hexdigest())
    text, found = F.col("text"), F.lit(PERSONAL)
    near = text.rlike("[0-9@]")  # most texts hold neither and are passed on
    matches = F.when(near, F.regexp_extract_all(text, found, F.lit(0)))
    marked = docs.withColumn(counted, F.transform(matches, lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new"))))
    values = F.transform(counted, lambda v: F.coalesce(v["new"], v["old"]))
    between = F.split(text, PERSONAL, -1)
    joined = F.array_join(F.zip_with(between, F.array_append(values, F.lit("")), lambda a, b: F.concat(a, b)), "")
    return marked.withColumns({
        "text": F.when(F.size(counted) > 0, joined).otherwise(text),
        counted: F.when(F.col(counted).isNull(), 0).otherwise(F.size(F.filter(counted, lambda v: v["new"].isNotNull()))).cast("long"),
    })
