"""Personal-data masking and free-text redaction as native column expressions.

All rules compile to JVM regular expressions, so masking a table stays inside
whole-stage code generation instead of calling Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An address at the very start of a value: local part, then '@' and a domain
# ending in a dot and at least two letters.
EMAIL_PREFIX = r"^([A-Za-z0-9._%+-]+)(@[A-Za-z0-9.-]+\.[A-Za-z]{2,})"
MASKED_EMAIL = "***@***.***"
# A digit (any script) that still has at least four digits after it.
PHONE_MASKED_DIGIT = r"(?U)\d(?=(?:\D*\d){4})"
# A word: a run of characters that are not Unicode white space.
WORD = r"(?U)\S+"

# Redaction patterns for free text: any e-mail address, then Japanese phone
# numbers written with hyphens, with the placeholders that replace them.
TEXT_EMAIL = r"[a-zA-Z0-9._%+\-]+@[a-zA-Z0-9.\-]+\.[a-zA-Z]{2,}"
TEXT_PHONE = r"0[0-9]{1,4}-[0-9]{1,4}-[0-9]{4}"
REDACTED_EMAIL = "***@***.***"
REDACTED_PHONE = "***-****-****"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def mask_email(col: Column | str) -> Column:
    """First character of the local part, five stars and the domain.

    NULL and '' stay as they are. A value that does not start with an address
    becomes a fixed placeholder; text after the address is dropped.
    """
    c = _c(col)
    masked = F.concat(
        F.substring(F.regexp_extract(c, EMAIL_PREFIX, 1), 1, 1),
        F.lit("*****"),
        F.regexp_extract(c, EMAIL_PREFIX, 2),
    )
    return (
        F.when(c.isNull() | (c == F.lit("")), c)
        .when(c.rlike(EMAIL_PREFIX), masked)
        .otherwise(F.lit(MASKED_EMAIL))
    )


def mask_phone(col: Column | str) -> Column:
    """Every digit but the last four becomes '*'; separators stay.

    NULL and '' give NULL; a value with four digits or fewer is unchanged.
    """
    c = _c(col)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("string")).otherwise(
        F.regexp_replace(c, PHONE_MASKED_DIGIT, "*")
    )


def mask_name(col: Column | str) -> Column:
    """Keep the first word, or the first character of a one-word name.

    NULL and '' give NULL. Words are split on Unicode white space, including
    the ideographic space.
    """
    c = _c(col)
    words = F.regexp_extract_all(c, F.lit(WORD), 0)
    return (
        F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("string"))
        .when(F.size(words) >= 2, F.concat(F.element_at(words, 1), F.lit(" ***")))
        .when(F.length(c) > 1, F.concat(F.substring(c, 1, 1), F.lit(" ***")))
        .otherwise(F.lit("***"))
    )


def mask_pii(df: DataFrame) -> DataFrame:
    """Mask whichever personal-data columns the frame has; others pass through."""
    rules = {
        "contact_email": mask_email,
        "email": mask_email,
        "phone": mask_phone,
        "contact_name": mask_name,
    }
    return df.withColumns({name: rule(name) for name, rule in rules.items() if name in df.columns})


def redact_text(col: Column | str) -> Column:
    """Replace e-mail addresses, then Japanese phone numbers, with placeholders."""
    c = _c(col)
    return F.regexp_replace(F.regexp_replace(c, TEXT_EMAIL, REDACTED_EMAIL), TEXT_PHONE, REDACTED_PHONE)


def redact_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({name: redact_text(name) for name in columns})
