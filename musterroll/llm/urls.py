"""Column expressions that extract URL components. All components are empty if the URL is null or has no ``://``."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, substring_index

from musterroll.functions.text import ascii_lower
from musterroll.llm.documents import text_or_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def extract_host(url_col: str = "url") -> Column:
    """Extract everything between the first ``://`` and the path, lowercasing ASCII letters."""
    return ascii_lower(regexp_extract(text_or_empty(url_col), _URL_PARTS_PATTERN, 1))


def extract_path(url_col: str = "url") -> Column:
    return regexp_extract(text_or_empty(url_col), _URL_PARTS_PATTERN, 2)


def extract_query(url_col: str = "url") -> Column:
    return regexp_extract(text_or_empty(url_col), _URL_PARTS_PATTERN, 3)


def extract_host_suffix(host: Column, n_labels: int) -> Column:
    """Extract the host's last ``n_labels`` labels (1: TLD, 2: domain), without user info, port or trailing dot."""
    return substring_index(
        regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", ""), ".", -n_labels
    )
