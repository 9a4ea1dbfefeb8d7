"""Address text expressions: postcodes, streets, house numbers, normalisation and natural sort."""

WHITE_SPACE = r"[ \t\n\x0B\f\r]"
MAX_HOUSE_DIGITS = 6


def is_zero_postcode(postcode: str) -> str:
    """Check whether a postcode is the all-zero placeholder for "unknown"."""
    return rf"({postcode} RLIKE r'\A0+\z')"


def is_known_postcode(postcode: str) -> str:
    """Check whether a postcode is neither empty nor all zeros."""
    return f"({postcode} RLIKE '[^0]')"


def is_valid_postcode(postcode: str) -> str:
    """Check whether a postcode is exactly five or seven digits, not all zeros; false for null."""
    return rf"coalesce({postcode} RLIKE r'\A(?!0+\z)([0-9]{{5}}|[0-9]{{7}})\z', false)"


def normalise_postcode(postcode: str) -> str:
    """Strip surrounding whitespace and leading zeros from a postcode."""
    return rf"regexp_replace({postcode}, r'\A{WHITE_SPACE}*0*|{WHITE_SPACE}+\z', '')"


def outcome(original: str, validated: str) -> str:
    """Classify a validation result as ``orphan``, ``no_original``, ``match`` or ``conflict``."""
    return f"""CASE WHEN {validated} IS NULL THEN 'orphan'
        WHEN {original} IS NULL THEN 'no_original'
        WHEN {original} = {validated} THEN 'match' ELSE 'conflict' END"""


def compose_street(street_type: str = "tipovial", street_name: str = "nomvial") -> str:
    """Concatenate the street type and name with a space, skipping nulls."""
    return f"concat_ws(' ', {street_type}, {street_name})"


def normalise_text(text: str) -> str:
    """Strip accents, convert to upper case, and collapse and trim whitespace for name matching.

    Spark SQL has no built-in Unicode normalisation, so this calls its bundled ICU library.
    Use it in a projection; Spark rejects the call inside aggregates and join conditions.
    """
    decomposed = (
        f"java_method('com.ibm.icu.text.Normalizer', 'decompose', {text}, false)"
    )
    unaccented = rf"regexp_replace({decomposed}, r'\p{{M}}+', '')"
    normalised = f"IF(octet_length({text}) > length({text}), {unaccented}, {text})"
    return f"trim(regexp_replace(upper({normalised}), r'{WHITE_SPACE}+', ' '))"


def tidy(text: str) -> str:
    """Normalise text to NFC, and collapse and trim whitespace; return null if it is blank.

    Like ``normalise_text``, this must be used in a projection.
    """
    composed = f"java_method('com.ibm.icu.text.Normalizer', 'compose', {text}, false)"
    normalised = f"IF(octet_length({text}) > length({text}), {composed}, {text})"
    non_blank = f"IF({text} RLIKE r'[^{WHITE_SPACE}]', {normalised}, NULL)"
    return f"trim(regexp_replace({non_blank}, r'{WHITE_SPACE}+', ' '))"


def match_key(normalised_street: str, normalised_number: str) -> str:
    """Build the address match key; null if the street is empty or the number has no digit 1-9."""
    is_matchable = f"{normalised_street} <> '' AND {normalised_number} RLIKE '[1-9]'"
    return rf"IF({is_matchable}, concat({normalised_street}, '\n', {normalised_number}), NULL)"


def parse_house_number(normalised_number: str) -> str:
    """Extract a house number's leading positive integer: 12 for ``012-A``, null for ``S/N``."""
    pattern = rf"r'\A0*([1-9][0-9]{{0,{MAX_HOUSE_DIGITS - 1}}})(?![0-9])'"
    return f"int(nullif(regexp_extract({normalised_number}, {pattern}), ''))"


def state_code(district_code: str = "cvegeo") -> str:
    """Return the two-digit state prefix of a district code, or ``unknown`` if it is null."""
    return f"coalesce(left({district_code}, 2), 'unknown')"


def natural_sort_key(name: str) -> str:
    """Build a key that sorts ``2`` before ``10`` by prefixing each digit run with its length."""
    tokens = f"regexp_extract_all({name}, '[0-9]+|[^0-9]+', 0)"
    digits = "trim(LEADING '0' FROM _token)"
    number_key = f"concat(lpad(string(length({digits})), 6, '0'), {digits})"
    return f"array_join(transform({tokens}, _token -> IF(_token RLIKE '[0-9]', {number_key}, _token)), '')"
