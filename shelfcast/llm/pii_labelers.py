"""PII candidate patterns and the weak supervision labelers that vote on each candidate.

Patterns never backtrack over a character run or restart inside one, so scanning takes linear time and
constant stack space on any input. Labelers read a candidate's ``kind``, its ``value`` and the context
``before`` and ``after`` it, and vote 1 for PII, -1 for non-PII or 0 to abstain.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "secret", "name")


class PiiPattern(NamedTuple):
    """A candidate regex, run only on texts that match the ``needs`` prefilter. Valid base matches are always PII."""

    kind: str
    regex: str
    needs: str = "[0-9]"
    is_base: bool = False


# Words that introduce a person's name without being part of it.
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora|Dear|Hello|Hi|Contact|Call|Ask"

PATTERNS = (
    PiiPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        is_base=True,
    ),
    PiiPattern("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", is_base=True),
    PiiPattern(
        "card",
        r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
        is_base=True,
    ),
    PiiPattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", is_base=True),
    PiiPattern(
        "email",
        r"(?i)(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[a-z0-9-]++(?:(?: ?[\[(]dot[\])] ?|\.)[a-z0-9-]++)++",
        needs=r"[\[(](?i:at)[\])]",
    ),
    PiiPattern(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){3,7}+\p{XDigit}{1,4}+(?![\w:])",
        needs=r":\p{XDigit}",
    ),
    PiiPattern(
        "card",
        r"[0-9](?<![0-9]{2})[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
    ),
    PiiPattern(
        "phone",
        r"(?=[(0-9])(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    PiiPattern("ssn", r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    PiiPattern(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
    ),
    PiiPattern(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{TITLES}) )\p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++)++",
        needs=r" \p{Lu}(?<=\p{Ll} \p{Lu})",
    ),
)

# Typical format of a well-formed value of each kind.
FORMAT_REGEXES = {
    "email": r"^[A-Za-z0-9].{0,253}[A-Za-z]{2}$",
    "ip": r"^(?:(?:0|[1-9][0-9]{0,2})(?:\.|$)){4}$|^(?:\p{XDigit}+:){7}|^\p{XDigit}{4}:.*:",
    "card": r"^[0-9]{15,16}$|^[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$|^[0-9]{4}([ -])[0-9]{6}\2[0-9]{5}$",
    "phone": r"^(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{1,4}\) ?)?[0-9]{1,4}(?:[ .-]?[0-9]{2,4}){1,4}$",
    "ssn": r"^[0-8]",
    "secret": r"^(?:\p{XDigit}{32}|\p{XDigit}{40}|\p{XDigit}{64}|(?:[a-z]{2,5}[_-])*[A-Za-z0-9]{20,100})$",
    "name": r"^\S{2,20} \S{2,20}(?: \S{2,20})?$",
}

# Gazetteers: common top-level domains, card issuer prefixes, country calling codes, published access
# key prefixes, and common given names in English, German, French and Spanish.
GIVEN_NAMES = (
    "Alice|Ana|Andrea|Andreas|Anna|Anne|Antonio|Barbara|Bob|Camille|Carlos|Carmen|Charles|Claire|Daniel|David"
    "|Elena|Elizabeth|Emily|Emma|Francisco|Hans|Isabel|Jacques|James|Jane|Javier|Jean|Jennifer|Jessica|John"
    "|José|Joseph|Juan|Julia|Karen|Klaus|Laura|Linda|Lisa|Lucía|Luis|Manuel|Maria|María|Marie|Mark|Mary"
    "|Michael|Michel|Miguel|Monika|Nathalie|Nicolas|Patricia|Paul|Pedro|Peter|Petra|Pierre|Richard|Robert"
    "|Sabine|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|William|Wolfgang"
)
KNOWN_VALUE_REGEXES = {
    "email": r"(?i)\b(?:com|org|net|edu|gov|io|info|uk|de|fr|es|it|nl|ch|at|ca|au|in|jp|cn|br|mx)$",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[4578]|6011|62|65)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "secret": r"^(?:AKIA|ASIA|AIza|gh[pousr]_|glpat-|[sr]k_live_|sk-|xox[abp]-|eyJ)",
    "name": rf"(?:^| )(?:{GIVEN_NAMES}) ",
}

# Known non-PII values: role mailboxes, reserved IP addresses, placeholders, and place or company name terms.
ALLOWLIST_REGEXES = {
    "email": r"(?i)^(?:no-?reply|postmaster|webmaster|info|support)\b|\.(?:png|jpe?g|gif|svg)$",
    "ip": r"^(?:0|127|255)\.",
    "card": r"^(?:0{4}|1234)",
    "phone": r"^\(?(?:000|800|888)\b",
    "ssn": r"^123-45-6789$",
    "secret": r"(?i)example|sample|x{6}|0{8}|^\p{XDigit}{8}-\p{XDigit}{4}-",
    "name": r"\b(?:The|New|North|South|East|West|United|Saint|San|University|Street|Avenue|Inc|Ltd|License)\b",
}

# Keywords in the preceding context that suggest a value is PII (positive) or is not (negative).
POSITIVE_CONTEXT_REGEXES = {
    "email": r"(?i)\b(?:e-?mail|mail|mailto|contact|write|reach|from|kontakt|courriel|correo)\b",
    "ip": r"(?i)\b(?:ip|ipv[46]|address|host|client|server|login|logged)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|payment|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono)\b",
    "ssn": r"(?i)\b(?:ssn|social security|taxpayer)\b",
    "secret": r"(?i)(?:token|secret|key|password|passwd|bearer|credential)\W{1,6}$",
    "name": rf"\b(?:{TITLES}|(?i:name is|name:|signed|regards,|sincerely,))\.?\s+$",
}
NEGATIVE_CONTEXT_REGEX = r"(?i)\b(?:version|release|build|isbn|order|invoice|serial|part|commit|sha\d*|md5|checksum)\b\W*$"


def is_valid() -> Column:
    """Return whether a candidate passes the validation for its kind, or null if no check applies."""
    value = F.col("value")
    digits = F.regexp_replace("value", "[^0-9]", "")
    return _by_kind(
        {
            "email": F.lit(True),
            "ip": F.when(
                ~value.contains(":"),
                value.rlike(
                    r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$"
                ),
            ),
            "card": _luhn_sum(digits) % 10 == 0,
            "phone": F.length(digits).between(9, 15),
            "ssn": ~value.rlike("^000|^666|^9|-00-|-0000"),
            "secret": F.when(F.size(F.array_distinct(F.split(value, ""))) < 10, False),
        }
    )


def build_labeler_votes() -> dict[str, Column]:
    """Return each labeler's vote expression, keyed by labeler name."""
    value, before = F.col("value"), F.col("before")
    has_complete_gazetteer = F.col("kind").isin("card", "name")
    has_distinctive_format = ~F.col("kind").isin("secret", "name")
    in_gazetteer = _matches_by_kind(value, KNOWN_VALUE_REGEXES)
    is_partial_token = before.rlike(r"[\p{L}0-9]\z|[0-9][./-]\z") | F.col(
        "after"
    ).rlike(r"^[\p{L}0-9]|^[./-][0-9]")
    return {
        "shape": _vote(
            _matches_by_kind(value, FORMAT_REGEXES) & has_distinctive_format,
            ~_matches_by_kind(value, FORMAT_REGEXES),
        ),
        "arithmetic": _vote(is_valid(), ~is_valid()),
        "gazetteer": _vote(
            in_gazetteer,
            ~in_gazetteer
            & has_complete_gazetteer
            & ~_matches_by_kind(before, POSITIVE_CONTEXT_REGEXES),
        ),
        "harmless_list": _vote(
            F.lit(False), _matches_by_kind(value, ALLOWLIST_REGEXES)
        ),
        "cue": _vote(
            _matches_by_kind(before, POSITIVE_CONTEXT_REGEXES),
            before.rlike(NEGATIVE_CONTEXT_REGEX),
        ),
        "boundary": _vote(F.lit(False), is_partial_token),
    }


def build_classifier_features() -> dict[str, Column]:
    """Return small integer features, unused by the labelers, that help the final classifier generalise."""
    value = F.col("value")
    char_mask = sum(
        value.rlike(regex).cast("int") * 2**bit
        for bit, regex in enumerate(("[0-9]", "[A-Z]", "[ .-]"))
    )
    prefix_type = F.when(F.col("before").rlike(r"[:=]\s*[\"']?\z"), 1).when(
        F.col("before").rlike(r"[.\n]\s*\z"), 2
    )
    return {
        "length": F.least(F.log2(F.length(value)).cast("int"), F.lit(7)),
        "mix": char_mask,
        "lead": prefix_type.otherwise(0),
    }


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _by_kind(expressions: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind, expr) for kind, expr in expressions.items())
    )


def _matches_by_kind(text: Column, regexes: Mapping[str, str]) -> Column:
    return _by_kind({kind: text.rlike(regex) for kind, regex in regexes.items()})


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return F.when(
            position % 2 == 1, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit)

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(
        weighted_digits, F.lit(0), lambda acc, digit: acc + digit.cast("int")
    )
