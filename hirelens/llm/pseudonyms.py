"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

A Feistel network permutes the digits of a number among all numbers of that
length, so equal values get equal pseudonyms in all documents and different
values stay different. Without the key it can't be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.matches import bound, replace_all

MONTH = "(?:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?|Sep(?:tember)?|Oct(?:ober)?|Nov(?:ember)?|Dec(?:ember)?)"
#: Dates in digits, which a time may follow, or with the month in English.
DAY = rf"(?:[0-9]{{4}}(?:-[0-9]{{1,2}}-|/[0-9]{{1,2}}/)[0-9]{{1,2}}|[0-9]{{1,2}}[./-][0-9]{{1,2}}[./-][0-9]{{4}}|[0-9]{{1,2}} {MONTH} [0-9]{{4}})(?![0-9A-Za-z&&[^T]]|T(?![0-9]{{2}}:))"
NAMED = rf"(?<![0-9A-Za-z]){MONTH} [0-9]{{1,2}},? [0-9]{{4}}(?![0-9A-Za-z])"
DATE = rf"(?<![0-9A-Za-z]){DAY}"
MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{M}\p{N}._%+-]{1,64}@[\p{L}\p{M}\p{N}-]{1,63}(?:\.[\p{L}\p{M}\p{N}-]{1,63})+"
OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ADDRESS = rf"(?<![0-9A-Za-z.]){OCTET}(?:\.{OCTET}){{3}}(?![0-9A-Za-z]|\.[0-9])"
#: IPv6 addresses of eight groups, or with :: for some of them.
ADDRESS6 = r"(?<![0-9A-Za-z:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?=[0-9A-Fa-f:]*[0-9])(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?)(?![0-9A-Za-z:])"
#: International bank account numbers, in one piece or in groups of four.
ACCOUNT = r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?)(?![0-9A-Za-z])"
#: Card numbers in one piece or in the groups that are printed on cards.
CARD = r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
#: North American phone numbers, social security numbers, which may have spaces where their name stands before, and national phone numbers with a leading 0.
LOCAL = r"[2-9][0-9]{9}(?![0-9])|(?<=(?i:ssn|social security)[^0-9]{0,20})[0-9]{3} [0-9]{2} [0-9]{4}|(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-]?[0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?0[0-9]{2,4}(?:\) ?|[ -])[0-9]{3,4}[ -]?[0-9]{3,5}"
#: International phone numbers have no fixed length; they end where another address, date or number begins.
NEXT = rf"{OCTET}(?:\.{OCTET}){{3}}|[0-9]{{2,4}}[./-][0-9]{{2}}[./-][0-9]{{2}}|{DAY}|{CARD}|{LOCAL}"
ABROAD = rf"\+[0-9](?:(?:(?: ?\(|\) ?|[ .-])(?!{NEXT}))?[0-9]){{7,14}}"
NUMBER = rf"(?<![0-9A-Za-z])(?:{CARD}|{LOCAL}|{ABROAD})(?![0-9A-Za-z])"
PERSONAL = f"{MAIL}|{NAMED}|{ADDRESS6}|{ACCOUNT}|(?=[0-9+(])(?:{DATE}|{ADDRESS}|{NUMBER})"
GATE = r"@|[0-9][0-9 ()./-]{5}|[a-z] [0-9]{1,2},? [0-9]{4}|[0-9] [A-Z][a-z]{2,8} [0-9]{4}|[A-Z]{2}[0-9]{2}[ 0-9A-Z]|::|(?:[0-9A-Fa-f]{1,4}:){7}"
ROUNDS = 8
#: Dates are permuted among the days from FIRST_DAY on, 200 times 366 of them; others stay.
FIRST_DAY, DAYS = "1900-01-01", (366, 200)


def _feistel(left: Column, right: Column, sizes: tuple[Column, Column], key: str, label: Column) -> Column:
    """Permute pairs (left, right) below ``sizes`` by turns: each half is shifted by a keyed hash of the other."""
    def shift(i: Column, other: Column) -> Column:
        return F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(key), label, i, other), 256), 1, 15), 16, 10).cast("long")

    def step(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(F.when(even, F.pmod(s["l"] + shift(i, s["r"]), sizes[0])).otherwise(s["l"]).alias("l"),
                        F.when(even, s["r"]).otherwise(F.pmod(s["r"] + shift(i, s["l"]), sizes[1])).alias("r"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.struct(left.cast("long").alias("l"), right.cast("long").alias("r")), step)


def permute_digits(digits: Column, key: str) -> Column:
    """A string of 2 to 36 digits as another one of the same length; one to one for a key."""
    def of(d: Column) -> Column:
        n = F.length(d)
        half = F.floor(n / 2).cast("int")
        sizes = tuple(F.pow(F.lit(10), x).cast("decimal(19,0)").cast("long") for x in (half, n - half))
        mixed = _feistel(F.substr(d, F.lit(1), half), F.substr(d, half + 1), sizes, key, n)
        return bound(mixed, lambda m: F.concat(F.lpad(m["l"].cast("string"), half, F.lit("0")), F.lpad(m["r"].cast("string"), n - half, F.lit("0"))))
    return bound(digits, of)


def _fill(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced by ``digits``, in order."""
    return F.array_join(F.zip_with(F.split(template, "[0-9]", -1), F.split(digits, ""), lambda gap, digit: F.concat(gap, F.coalesce(digit, F.lit("")))), "")


def _number(match: Column, key: str) -> Column:
    """Payment card numbers keep a right check digit, phone numbers their country code; other numbers stay."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    country = F.regexp_extract(match, r"^\+[0-9]{1,3}(?=[ (.-])", 0)
    rest = F.substr(match, F.length(country) + 1)
    card = (F.length(digits) >= 13) & F.call_function("luhn_check", digits) & ~match.startswith("+")
    written_out = match.rlike(r"^\+|[ ().-]|^[2-9][0-9]{9}$") & (F.length(digits) <= 15)

    def checked(body: Column) -> Column:
        return F.concat(body, F.get(F.filter(F.array(*map(F.lit, "0123456789")), lambda c: F.call_function("luhn_check", F.concat(body, c))), F.lit(0)))

    return (F.when(card, _fill(match, bound(permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key), checked)))
            .when(written_out, F.concat(country, _fill(rest, permute_digits(F.regexp_replace(rest, "[^0-9]", ""), key))))
            .otherwise(match))


def _address(match: Column, key: str) -> Column:
    """Another IPv4 address."""
    parts = F.transform(F.split(match, "[.]"), lambda x: x.cast("int"))
    mixed = bound(parts, lambda p: _feistel(p[0] * 256 + p[1], p[2] * 256 + p[3], (F.lit(65536), F.lit(65536)), key, F.lit("address")))
    return bound(mixed, lambda m: F.concat_ws(".", F.floor(m["l"] / 256), m["l"] % 256, F.floor(m["r"] / 256), m["r"] % 256))


def _address6(match: Column, key: str) -> Column:
    """A keyed address in the range for documentation; the same one for all spellings of an address."""
    def groups(text: Column) -> Column:
        return F.filter(F.split(text, ":"), lambda x: x != "")
    ends = F.split(F.lower(match), "::")
    left, right = groups(ends[0]), F.coalesce(groups(F.get(ends, F.lit(1))), F.array().cast("array<string>"))
    zeros = F.array_repeat(F.lit("0"), F.greatest(8 - F.size(left) - F.size(right), F.lit(0)))
    whole = F.array_join(F.transform(F.concat(left, zeros, right), lambda x: F.lpad(x, 4, "0")), ":")
    digest = F.sha2(F.concat(F.lit(key + ":"), whole), 256)
    return F.concat_ws(":", F.lit("2001:db8"), *[F.substring(digest, 1 + 4 * i, 4) for i in range(6)])


def _remainder(text: Column) -> Column:
    """An account number's remainder by 97, with letters as 10 to 35."""
    return F.aggregate(F.filter(F.split(text, ""), lambda c: c != ""), F.lit(0), lambda n, c: F.when(c >= "A", n * 100 + F.ascii(c) - 55).otherwise(n * 10 + F.ascii(c) - 48) % 97)


def _account(match: Column, key: str) -> Column:
    """Account numbers with right check digits get others in the same country, with letters in the same places."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    country, own = F.substring(plain, 1, 2), F.substr(plain, F.lit(5))

    def change(x: Column) -> Column:
        check = F.lpad((98 - _remainder(F.concat(x, country, F.lit("00")))).cast("string"), 2, "0")
        moved = F.concat(country, check, x)
        return F.when(match.contains(" "), F.trim(F.regexp_replace(moved, "(.{4})", "$1 "))).otherwise(moved)

    digits = F.regexp_replace(own, "[^0-9]", "")
    right = (_remainder(F.concat(own, F.substring(plain, 1, 4))) == 1) & (F.length(digits) >= 2)
    return F.when(right, bound(_fill(own, permute_digits(digits, key)), change)).otherwise(match)


def _date(match: Column, key: str) -> Column:
    """Dates that exist get another date in the same notation, with two digits for day and month. With slashes the
    month is first, with dots and hyphens the day, unless only the other fits."""
    def all_of(*notations: str) -> Column:
        return F.array(*map(F.lit, notations))
    notations = (F.when(match.rlike("^[0-9]{4}-"), all_of("yyyy-M-d")).when(match.rlike("^[0-9]{4}/"), all_of("yyyy/M/d"))
                 .when(match.rlike("^[A-Z]"), F.when(match.contains(","), all_of("MMMM d, yyyy", "MMM d, yyyy")).otherwise(all_of("MMMM d yyyy", "MMM d yyyy")))
                 .when(match.rlike("[A-Z]"), all_of("d MMMM yyyy", "d MMM yyyy"))
                 .when(match.contains("."), all_of("d.M.yyyy")).when(match.contains("-"), all_of("d-M-yyyy", "M-d-yyyy")).otherwise(all_of("M/d/yyyy", "d/M/yyyy")))
    fitting = F.filter(notations, lambda n: F.try_to_timestamp(match, n).isNotNull())

    def move(n: Column) -> Column:
        day = F.datediff(F.try_to_timestamp(match, n).cast("date"), F.lit(FIRST_DAY).cast("date"))
        mixed = _feistel(F.pmod(day, F.lit(DAYS[0])), F.floor(day / DAYS[0]), tuple(map(F.lit, DAYS)), key, F.lit("date"))
        moved = bound(mixed, lambda m: F.call_function("date_format", F.date_add(F.lit(FIRST_DAY).cast("date"), (m["r"] * DAYS[0] + m["l"]).cast("int")), F.regexp_replace(n, "(?<!M)(M|d)(?!M)", "$1$1")))
        return F.when((day >= 0) & (day < DAYS[0] * DAYS[1]), moved)

    return F.coalesce(bound(F.get(fitting, F.lit(0)), move), match)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in the column ``text`` replaced; other columns stay as they are.

    Replaced are payment card numbers with a right check digit, phone and social
    security numbers in their usual notations, bank account numbers with right check
    digits, dates that exist, in digits or with an English month, IPv4 and IPv6
    addresses, and mail addresses (by a keyed name at an invalid domain). Other
    numbers, and null and empty texts, stay.
    """
    mail = lambda m: F.concat(F.substring(F.sha2(F.concat(F.lit(key + ":"), F.lower(m)), 256), 1, 12), F.lit("@mail.invalid"))
    change = lambda m: F.when(m.contains("@"), mail(m)).when(m.rlike(f"^(?:{DATE}|{NAMED})$"), _date(m, key)).when(m.rlike(f"^{ADDRESS6}$"), _address6(m, key)).when(m.rlike(f"^{ACCOUNT}$"), _account(m, key)).when(m.rlike(f"^{ADDRESS}$"), _address(m, key)).otherwise(_number(m, key))
    return docs.withColumn("text", F.when(F.col("text").rlike(GATE), bound(F.col("text"), lambda t: replace_all(t, F.lit(PERSONAL), change))).otherwise(F.col("text")))
