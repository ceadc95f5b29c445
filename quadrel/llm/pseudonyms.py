"""Replaces personal data in texts by pseudonyms of the same format.

A number that passes its format's own check (the check digit of a card, the
calendar for a date, the value range of an address) is permuted within that format
by a keyed Feistel network.  So a card becomes another valid card and a date another
date, equal values get equal pseudonyms in all documents, different values stay
different, and only who holds the key can tell which was which.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8

#: What is looked for.  Each starts and ends where no word or number goes on.
SECRET_NAME = "(?i:password|passwd|token|secret|api_?key)"
#: A secret goes on up to its closing quote or white space, whatever signs it has. After a
#: colon and a space, an unquoted word is only a secret if it has a digit or a capital within:
#: "the secret: patience" is prose.
QUOTED = r"""(?:"[^"\r\n]++"|'[^'\r\n]++')"""
CREDENTIAL = (
    SECRET_NAME + r"""\b["']?\s{0,3}(?:[=:]>?\s{0,3}""" + QUOTED + r"""|(?:=>?\s{0,3}|:)["']?[^\s"']{4,}+"""
    r"""|:\s{1,3}["']?(?=[^\s"']{6})(?=[^\s"']*?(?:\d|[a-z][A-Z]))[^\s"']++)"""
)
EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
DATE = r"(?<![\w.-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}|\d\d-\d\d-\d{4})(?!\w|[./-]\d)"
PHONE = r"(?<![\w+])(?:(?:(?:\+|00)?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10})(?![\w]|[.-]\d)"
SOCIAL = r"(?<![\w-])\d{3}-\d\d-\d{4}(?!\w|-\d)"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
CARD = r"(?<!\w)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?!\w)"
#: Numbers with a country's code (French and Spanish ones have nine digits after it), and
#: French, Spanish and German ones as they are written at home.
ABROAD = (
    r"(?<![\w+]|\d[.,/-])(?:"
    r"(?:\+|00(?=\d{1,3}[ ./(-]))(?:3[34](?:[ ./-]?\(0\))?(?:[ ./-]?\d){9}|[2-9](?:[ ./()-]{0,3}\d){8,14})"
    r"|0[1-9](?:[ .-]\d\d){4}"
    r"|[6-9](?:\d\d \d\d|\d \d{3}) \d\d \d\d"
    r"|(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}(?: ?[/-] ?| ))\d{5,8}"
    r")(?!\w|[./-]\d)"
)
COUNTRY = "(?:7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
ANY = "|".join((CREDENTIAL, EMAIL, DATE, PHONE, SOCIAL, ADDRESS, CARD, ABROAD))

#: Layouts of dates (the day comes before the month where it isn't the year), with the pattern that tells them apart.
DATE_LAYOUTS = {
    r"^\d{4}-": "yyyy-MM-dd",
    r"^\d{4}/": "yyyy/MM/dd",
    r"^\d\d\.": "dd.MM.yyyy",
    r"^\d\d/": "dd/MM/yyyy",
    r"^\d\d-": "dd-MM-yyyy",
}
#: Layouts with the month first, for dates whose second number can't be a month.
MONTH_FIRST = {r"^\d\d/": "MM/dd/yyyy", r"^\d\d-": "MM-dd-yyyy"}
#: The days of 1900 to 2099 are 319 times 229.
FIRST_DAY, DAY_SIDES = "1900-01-01", (319, 229)
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def pseudonymized(text: Column | str, key: str) -> Column:
    """The text with every value found replaced by its pseudonym under ``key``.

    Everything else stays as it is, including numbers that fail their check.  Null
    stays null, and a text without such values is returned unchanged.
    """
    text = F.col(text) if isinstance(text, str) else text
    replaced = F.zip_with(
        F.split(text, ANY, -1),
        F.transform(found_values(text), lambda value: pseudonym(value, key)),
        lambda between, value: F.concat(between, F.coalesce(value, F.lit(""))),
    )
    # Most texts hold neither a digit nor an address and need no search.
    worth = text.rlike(f"[0-9@]|{SECRET_NAME}")
    return F.when(worth, F.when(text.rlike(ANY), F.array_join(replaced, "")).otherwise(text)).otherwise(text)


def found_values(text: Column) -> Column:
    """All values that look like personal data, in their order."""
    return F.regexp_extract_all(text, F.lit(ANY), F.lit(0))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value, or the value itself if it isn't valid."""
    digits = F.regexp_replace(value, r"\D", "")
    cases = [
        (value.rlike(f"^(?:{CREDENTIAL})$"), _credential(value, key)),
        (value.contains("@"), _email(value, key)),
        (value.rlike(f"^(?:{DATE})$"), _date(value, key)),
        (value.rlike(f"^(?:{PHONE})$"), _laid_out(value, _phone(digits, key))),
        (value.rlike(f"^(?:{SOCIAL})$"), _laid_out(value, _social(digits, key))),
        (value.rlike(f"^(?:{ADDRESS})$"), _address(value, key)),
        (~value.rlike(f"^(?:{CARD})$"), _laid_out(value, _abroad(value, digits, key))),
    ]
    chosen = F.when(*cases[0])
    for case in cases[1:]:
        chosen = chosen.when(*case)
    return F.coalesce(chosen.otherwise(_laid_out(value, _card(digits, key))), value)


def permuted(value: Column, left: int | Column, right: int | Column, key: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``left * right - 1``.

    The two halves of the number take turns in being shifted by a hash of the other.
    """

    def one_round(halves: Column, turn: Column) -> Column:
        a, b = halves["a"], halves["b"]
        odd = turn % 2 == 1
        shift = _number(_digest(key, turn, F.when(odd, b).otherwise(a).cast("string")))
        return F.struct(
            F.when(odd, (a + shift) % left).otherwise(a).alias("a"),
            F.when(odd, b).otherwise((b + shift) % right).alias("b"),
        )

    value = value.cast("long")
    start = F.struct(
        F.floor(value / right).cast("long").alias("a"), (value % right).cast("long").alias("b")
    )
    return F.aggregate(_turns(), start, one_round, lambda s: s["a"] * right + s["b"])


def permuted_letters(value: Column, key: str) -> Column:
    """A keyed permutation of texts: digits stay digits, and letters keep their case."""
    half = F.floor(F.length(value) / 2).cast("int")

    def shifted(part: Column, other: Column, turn: Column) -> Column:
        def moved(letter: Column, i: Column, digests: Column) -> Column:
            digest = F.get(digests, F.floor(i / 32).cast("int"))
            shift = F.conv(F.substr(digest, (i % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")

            def within(alphabet: str) -> Column:
                at = (F.instr(F.lit(alphabet), letter) - 1 + shift) % len(alphabet)
                return F.substr(F.lit(alphabet), at + 1, F.lit(1))

            return F.coalesce(
                *(F.when(F.instr(F.lit(a), letter) > 0, within(a)) for a in ALPHABETS), letter
            )

        letters = F.filter(F.split(part, ""), lambda x: x != "")
        # Each digest serves 32 letters.  They are made once for all letters of the part.
        blocks = F.sequence(F.lit(0), F.floor(F.length(part) / 32).cast("int"))
        first = F.array(_digest(key, turn, other))
        digests = F.transform(
            first,
            lambda d: F.transform(blocks, lambda n: F.when(n == 0, d).otherwise(_digest(key, n, d))),
        )
        return F.array_join(
            F.flatten(F.transform(digests, lambda d: F.transform(letters, lambda x, i: moved(x, i, d)))), ""
        )

    def one_round(halves: Column, turn: Column) -> Column:
        a, b = halves["a"], halves["b"]
        return F.when(turn % 2 == 1, F.struct(shifted(a, b, turn).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), shifted(b, a, turn).alias("b"))
        )

    start = F.struct(
        F.substr(value, F.lit(1), half).alias("a"), F.substr(value, half + 1).alias("b")
    )
    return F.aggregate(_turns(), start, one_round, lambda s: F.concat(s["a"], s["b"]))


def _turns() -> Column:
    return F.sequence(F.lit(1), F.lit(ROUNDS))


def _digest(key: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), half), 256)


def _number(digest: Column) -> Column:
    return F.conv(F.substr(digest, F.lit(1), F.lit(12)), 16, 10).cast("long")


def _laid_out(value: Column, digits: Column) -> Column:
    """``digits`` in place of the digits of ``value``, with its spaces and signs."""

    def placed(letter: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), r"\D", ""))
        return F.when(letter.rlike(r"\d"), F.substr(digits, before, F.lit(1))).otherwise(letter)

    return F.when(digits.isNotNull(), F.array_join(F.transform(F.split(value, ""), placed), ""))


def _padded(number: Column, length: int | Column) -> Column:
    return F.lpad(number.cast("string"), length, "0")


def _part(digits: Column, start: int, length: int) -> Column:
    return F.substr(digits, F.lit(start), F.lit(length)).cast("long")


def _credential(value: Column, key: str) -> Column:
    parts = r"""(?s)^(.*?[=:]>?\s*["']?)(.*?)(["']?)$"""
    name, secret, quote = (F.regexp_extract(value, parts, i) for i in (1, 2, 3))
    return F.concat(name, permuted_letters(secret, key), quote)


def _email(value: Column, key: str) -> Column:
    name, host = F.split_part(value, F.lit("@"), F.lit(1)), F.split_part(value, F.lit("@"), F.lit(2))
    return F.concat(permuted_letters(name, key), F.lit("@"), host)


def _date(value: Column, key: str) -> Column:
    """Another day of 1900 to 2099; null for days that aren't in the calendar."""
    out = None
    left, right = DAY_SIDES
    for pattern, layout in DATE_LAYOUTS.items():
        day = F.datediff(F.try_to_timestamp(value, F.lit(layout)).cast("date"), F.lit(FIRST_DAY))
        other = F.date_add(F.lit(FIRST_DAY).cast("date"), permuted(day, left, right, key).cast("int"))
        case = value.rlike(pattern), F.when(day.between(0, left * right - 1), F.date_format(other, layout))
        out = F.when(*case) if out is None else out.when(*case)
    return F.coalesce(out, *(F.when(value.rlike(p), _month_first(value, m, key)) for p, m in MONTH_FIRST.items()))


def _month_first(value: Column, layout: str, key: str) -> Column:
    """Another day after the 12th of its month, so that it can't be read day first either."""
    date = F.try_to_timestamp(value, F.lit(layout)).cast("date")
    month = (F.year(date) - 1900) * 12 + F.month(date) - 1

    def last(number: Column) -> Column:
        """The last day of the month that a number stands for."""
        return F.last_day(F.add_months(F.lit(FIRST_DAY).cast("date"), (number % 2_400).cast("int")))

    def day(number: Column) -> Column:
        return (F.floor(number / 2_400) + 13).cast("int")

    def walked(number: Column, turn: Column) -> Column:
        # One in 34 numbers is a day like February 30, from which the permutation goes on.
        done = (turn > 1) & (day(number) <= F.dayofmonth(last(number)))
        return F.when(done, number).otherwise(permuted(number, 19, 2_400, key))

    start = ((F.dayofmonth(date) - 13) * 2_400 + month).cast("long")
    other = F.aggregate(F.sequence(F.lit(1), F.lit(20)), start, walked)
    shown = F.transform(
        F.array(other), lambda n: F.date_format(F.date_add(F.trunc(last(n), "month"), day(n) - 1), layout)
    )
    return F.when((F.dayofmonth(date) > 12) & month.between(0, 2_399), F.get(shown, F.lit(0)))


def _phone(digits: Column, key: str) -> Column:
    """Area codes and exchanges from 200 on stay in that range, and all others out of it."""
    own = F.right(digits, F.lit(10))
    area, exchange, line = _part(own, 1, 3), _part(own, 4, 3), _part(own, 7, 4)
    usual = (area >= 200) & (exchange >= 200)
    # The others are those with a lower area code, then those with only a lower exchange.
    index = (
        F.when(usual, (area - 200) * 800 + exchange - 200)
        .when(area < 200, area * 1_000 + exchange)
        .otherwise(200_000 + (area - 200) * 200 + exchange)
    )
    # There are 80,000 times 80,000 usual numbers and 60,000 times 60,000 others.
    side = F.when(usual, 80_000).otherwise(60_000)
    other = permuted(index * 10_000 + line, side, side, key)
    index = F.floor(other / 10_000)
    start = (
        F.when(usual, (F.floor(index / 800) + 200) * 1_000 + index % 800 + 200)
        .when(index < 200_000, index)
        .otherwise((F.floor((index - 200_000) / 200) + 200) * 1_000 + index % 200)
    )
    return F.concat(
        F.substr(digits, F.lit(1), F.length(digits) - 10), _padded(start, 6), _padded(other % 10_000, 4)
    )


def _abroad(value: Column, digits: Column, key: str) -> Column:
    """The country's code and the digit after it stay, which tells mobile numbers in many countries."""
    kept = F.when(
        value.rlike(r"^(?:\+|00)"), F.regexp_extract(digits, f"^(?:00)?{COUNTRY}0?[0-9]", 0)
    ).otherwise(F.regexp_extract(digits, "^0?[0-9]", 0))
    return F.concat(kept, permuted_letters(F.substr(digits, F.length(kept) + 1), key))


def _social(digits: Column, key: str) -> Column:
    """Areas run from 001 to 899 without 666; groups and serials start from 1."""
    area, group, serial = _part(digits, 1, 3), _part(digits, 4, 2), _part(digits, 6, 4)
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    index = area - F.when(area > 666, 2).otherwise(1)
    other = permuted((index * 99 + group - 1) * 9_999 + serial - 1, 898 * 99, 9_999, key)
    index = F.floor(other / (99 * 9_999))
    return F.when(
        valid,
        F.concat(
            _padded(index + F.when(index >= 665, 2).otherwise(1), 3),
            _padded(F.floor(other / 9_999) % 99 + 1, 2),
            _padded(other % 9_999 + 1, 4),
        ),
    )


def _address(value: Column, key: str) -> Column:
    """The first number of an internet address stays; the other three are permuted."""
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    other = permuted(parts[1] * 65_536 + parts[2] * 256 + parts[3], 4_096, 4_096, key)
    numbers = [parts[0], F.floor(other / 65_536), F.floor(other / 256) % 256, other % 256]
    return F.when(
        F.forall(parts, lambda x: x <= 255),
        F.concat_ws(".", *(x.cast("string") for x in numbers)),
    )


def _card(digits: Column, key: str) -> Column:
    """Issuer and length stay, and the last digit is the check digit of the rest."""
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    own = F.substr(digits, F.lit(7), F.length(digits) - 7)
    other = F.concat(F.substr(digits, F.lit(1), F.lit(6)), permuted_letters(own, key))
    return F.when(
        F.right(digits, F.lit(1)) == _check_digit(body), F.concat(other, _check_digit(other))
    )


def _check_digit(body: Column) -> Column:
    """From the right, every other digit counts double, with the digits of its double summed."""
    letters = F.split(F.reverse(body), "")

    def counted(letter: Column, i: Column) -> Column:
        digit = letter.cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    total = F.aggregate(F.transform(letters, counted), F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return ((10 - total % 10) % 10).cast("string")
