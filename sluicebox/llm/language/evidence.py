"""Extract language signals from a page's markup and URL."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for language declarations in markup, in order of precedence.
DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([\w-]+)""",
    r"""(?i)<meta\b(?=[^<>]*?(?:content-language|og:locale["'\s]))"""
    r"""[^<>]*?\scontent\s*=\s*["']?\s*([\w-]+)""",
)
HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
# A name registered under a top-level domain or a country-code second-level domain such as co.uk.
DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gob|gov|net|org)\.[a-z]{2}|[a-z][^.]*))$"
)
TLD_PATTERN = r"\.([a-z][^.]*)$"

# For each language, the TLDs of the countries where it is the primary language.
COUNTRY_TLDS_BY_LANGUAGE = {
    "cs": "cz",
    "da": "dk",
    "de": "at de li",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fi": "fi",
    "fr": "fr mc sn",
    "hu": "hu",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}


def extract_declared_language(html: Column) -> Column:
    """Return the language tag in a page's markup, or null if there is none."""
    return F.coalesce(
        *(_extract_or_null(html, pattern) for pattern in DECLARED_LANGUAGE_PATTERNS)
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL. A bare name, such as a source name, counts as a host."""
    return F.rtrim(
        _extract_or_null(F.lower(url.cast("string")), HOST_PATTERN), F.lit(".")
    )


def extract_domain(host: Column) -> Column:
    """Return the registered domain of a host, falling back to the host itself."""
    return F.coalesce(_extract_or_null(host, DOMAIN_PATTERN), host)


def extract_tld(host: Column) -> Column:
    """Return the top-level domain of a host, or null if there is none."""
    return _extract_or_null(host, TLD_PATTERN)


def tld_matches_language(tld: Column, language: str) -> Column:
    """Check whether ``language`` is the primary language of the TLD's country."""
    return F.coalesce(
        tld.isin(COUNTRY_TLDS_BY_LANGUAGE.get(language, "").split()), F.lit(False)
    )


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
