"""Normalise user-entered URLs and derive directory slugs from them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_replace,
    replace,
    substring,
    when,
)

from gleanery.functions.text import first_match, empty_to_null, strip

DATASET_HUB = "https://www.hub.example/datasets/"
API_KEY_PARAMETER = "serviceKey"
MAX_URL_SLUG = 90


def normalize_url(url: Column | str) -> Column:
    """Trim a URL and prepend ``https://`` if it has no HTTP(S) scheme. Return null if it is blank or has no host."""
    with_scheme = regexp_replace(strip(url), r"\A(?!https?://)", "https://")
    return first_match(with_scheme, r"(?s)\A(https?://[^/?#].*)")


def url_host(url: Column | str) -> Column:
    """Extract the host from a normalised URL, preserving its case and port."""
    return first_match(url, r"\Ahttps?://([^/?#]+)")


def _slug(text: Column | str, unsafe_pattern: str) -> Column:
    return empty_to_null(btrim(regexp_replace(text, unsafe_pattern, "_"), lit("_")))


def url_slug(url: Column) -> Column:
    """Build the directory name for a web page from the host and path of its normalised URL."""
    slug = _slug(first_match(url, r"\Ahttps?://([^?#]+)"), "[^0-9a-zA-Z가-힣_-]+")
    return when(
        url.isNotNull(),
        coalesce(substring(lower(slug), 1, MAX_URL_SLUG), lit("web_page")),
    )


def feed_slug(dataset_name: Column | str) -> Column:
    """Build the directory name for an API feed."""
    return coalesce(_slug(dataset_name, r"[^\p{L}\p{N}_-]"), lit("public_statistics"))


def normalize_dataset_id(name_or_url: Column | str, hub: str = DATASET_HUB) -> Column:
    """Normalise a dataset name or hub URL to a lowercase ``owner/name`` ID."""
    prefix = hub.partition("://")[2].removeprefix("www.").lower()
    return btrim(
        regexp_replace(
            lower(strip(name_or_url)), rf"\Ahttps?://(www\.)?\Q{prefix}\E", ""
        ),
        lit("/"),
    )


def dataset_slug(dataset_id: Column | str) -> Column:
    """Build the directory name for a dataset."""
    return replace(dataset_id, lit("/"), lit("__"))


def strip_api_key(url: Column | str, parameter: str = API_KEY_PARAMETER) -> Column:
    """Remove the API key parameter and any trailing ``?`` from a URL, preserving the order of other parameters."""
    key_pattern = rf"\Q{parameter}\E(?:=[^&#]*+)?"
    partially_stripped = regexp_replace(url, rf"(?<=[?&]){key_pattern}&", "")
    return regexp_replace(
        partially_stripped, rf"(?:\?&?{key_pattern}|&{key_pattern}|\?)(?=#|\z)", ""
    )
