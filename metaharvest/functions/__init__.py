"""Column expressions: text cleaning, list and map encoding, URL to country."""

from metaharvest.functions.collections import (
    default_if_null,
    display_names,
    encode_resources,
    first_resource,
    join_descriptions,
    join_display_names,
    organization_name,
    resources_to_map,
    split_list,
)
from metaharvest.functions.text import (
    clean_descriptions,
    clean_resources,
    clean_title,
    format_key_value,
    null_as_text,
)
from metaharvest.functions.urls import country_of_url, host_tld, tld_country, url_host

__all__ = [
    "clean_descriptions", "clean_resources", "clean_title", "country_of_url",
    "default_if_null", "display_names", "encode_resources", "first_resource",
    "format_key_value", "host_tld", "join_descriptions", "join_display_names",
    "null_as_text", "organization_name", "resources_to_map", "split_list",
    "tld_country", "url_host",
]
