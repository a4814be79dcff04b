"""The nine-entry licence table, as inline map expressions.

A literal map lookup needs no join and no broadcast: it is a constant folded into the
projection, so it costs nothing per row beyond a hash probe.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_COMMONS_URL = "http://www.photos.example.com/commons/usage/"

# Licence codes whose photos the jobs treat as openly licensed (0 and 9 are not).
OPEN_LICENSES = (1, 2, 3, 4, 5, 6, 7, 8)

# Creative Commons licence slugs and names for codes 1 to 6, in code order.
CC_LICENSES = {
    1: ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    2: ("by-nc", "Attribution-NonCommercial"),
    3: ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
    4: ("by", "Attribution"),
    5: ("by-sa", "Attribution-ShareAlike"),
    6: ("by-nd", "Attribution-NoDerivatives"),
}
US_GOVERNMENT_URL = "http://www.usa.gov/copyright.shtml"


def license_urls(commons_url: str = DEFAULT_COMMONS_URL) -> dict[int, str]:
    urls = {0: ""}
    for code, (slug, _) in CC_LICENSES.items():
        urls[code] = f"https://creativecommons.org/licenses/{slug}/2.0/"
    urls[7] = commons_url
    urls[8] = US_GOVERNMENT_URL
    return urls


def license_phrases(commons_url: str = DEFAULT_COMMONS_URL) -> dict[int, str]:
    urls = license_urls(commons_url)
    phrases = {0: "is All Rights Reserved"}
    for code, (_, name) in CC_LICENSES.items():
        phrases[code] = (f'is licensed under a <a rel="license" href="{urls[code]}">'
                         f"Creative Commons {name} 2.0 Generic License</a>")
    phrases[7] = f'has <a rel="license" href="{urls[7]}">no known copyright restrictions</a>'
    phrases[8] = f'is <a rel="license" href="{urls[8]}">a United States Government Work</a>'
    return phrases


def _lookup(table: dict[int, str], code) -> Column:
    code = F.col(code) if isinstance(code, str) else code
    m = F.create_map(*[x for k, v in sorted(table.items()) for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, code)


def license_url(code, commons_url: str = DEFAULT_COMMONS_URL) -> Column:
    return _lookup(license_urls(commons_url), code)


def license_phrase(code, commons_url: str = DEFAULT_COMMONS_URL) -> Column:
    return _lookup(license_phrases(commons_url), code)


def license_code(url) -> Column:
    """The code of a licence URL with or without its scheme: 0 for an empty one, null for others."""
    rest = F.regexp_replace(F.col(url) if isinstance(url, str) else url, "^https?://", "")
    code = F.when(rest == "", 0)
    for number, (slug, _) in CC_LICENSES.items():
        code = code.when(rest == f"creativecommons.org/licenses/{slug}/2.0/", number)
    return code.when(rest.endswith("/commons/usage/"), 7).when(rest == "www.usa.gov/copyright.shtml", 8)
