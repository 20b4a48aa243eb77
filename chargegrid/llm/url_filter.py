"""Allow or block URLs by host and path rules, in a single pass without a shuffle."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, regexp_extract, translate

from chargegrid.llm.frames import sanitise_text, with_kernel_columns
from chargegrid.llm.wildcards import GlobSet

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches anything that can make a host and path differ from their canonical form.
_NON_CANONICAL_PATTERN = r"[@:%\\]|\./|/\.|//|^[^/]*$"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and its subdomains. ``host`` and ``path`` are globs."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def canonicalise_url(host_and_path: str) -> str:
    """Normalise a host and path to the canonical form that rules are written against (RFC 3986, section 6).

    User info, port and trailing dots are stripped from the host. Percent-escapes are decoded, backslashes are treated
    as slashes, empty path segments are dropped, and ``.`` and ``..`` segments are resolved.
    """
    authority, _, path = host_and_path.replace("\\", "/").partition("/")
    host = re.sub(r":[0-9]*\Z", "", authority.rpartition("@")[2])
    *segments, last_segment = unquote(path).split("/")
    if last_segment in (".", ".."):
        segments = [*segments, last_segment]
        last_segment = ""
    resolved_segments = []
    for segment in segments:
        if segment == "..":
            del resolved_segments[-1:]
        elif segment not in ("", "."):
            resolved_segments.append(segment)
    return "/".join(
        [
            unquote(host).translate(_LOWER_CASE).rstrip("."),
            *resolved_segments,
            last_segment,
        ]
    )


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    column: str = "url",
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the name of the matching ``rule``, and the ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A to Z lowercased; the path runs from
    there to ``?``, ``#`` or the end. Both are empty for a null URL or one without ``://``.

    The longest matching rule wins; ties go to block rules, then to the first by name. If no rule matches, ``rule`` is
    null and the URL is matched again after :func:`canonicalise_url`, so alternative spellings cannot bypass a rule. If
    there is still no match, the verdict is ``default``.

    Long URLs are not truncated. Rows are evaluated independently, so duplicates are kept and empty input gives an empty
    result. Other columns pass through unless their name collides with an output column.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    for rule in sorted_rules:
        if (
            rule.verdict not in (ALLOW, BLOCK)
            or "/" in rule.host
            or not rule.path.startswith("/")
        ):
            raise ValueError(f"not a valid rule: {rule}")
    # Prefixing hosts with a dot lets one pattern match a host and its subdomains, but not other hosts with that suffix.
    automaton = GlobSet(
        [f"*.{rule.host.translate(_LOWER_CASE)}{rule.path}**" for rule in sorted_rules]
    )
    rule_names = pa.array([None, *(rule.name for rule in sorted_rules)], pa.string())
    verdicts = pa.array([default, *(rule.verdict for rule in sorted_rules)])

    def match_rules(urls: pa.Array) -> list[pa.Array]:
        raw_urls = urls.to_numpy(zero_copy_only=False)
        rule_indices = automaton.first_match(raw_urls) + 1
        verdict_indices = rule_indices.copy()
        maybe_non_canonical = pc.match_substring_regex(
            urls, _NON_CANONICAL_PATTERN
        ).to_numpy(zero_copy_only=False)
        if len(
            retry_indices := np.flatnonzero(maybe_non_canonical & (rule_indices == 0))
        ):
            verdict_indices[retry_indices] = (
                automaton.first_match(
                    ["." + canonicalise_url(url[1:]) for url in raw_urls[retry_indices]]
                )
                + 1
            )
        return [rule_names.take(rule_indices), verdicts.take(verdict_indices)]

    host, path = (
        regexp_extract(sanitise_text(column), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_pages = pages.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )
    return with_kernel_columns(
        parsed_pages,
        concat(lit("."), "host", "path"),
        lambda: match_rules,
        rule="string",
        verdict="string",
    )
