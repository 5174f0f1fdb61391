"""URL filtering: allow or block pages by explicit rules, falling back to host reputation.

Only built-in Spark functions are used. Pages are pre-aggregated per host before any shuffle, and
hosts are joined back with a size-checked broadcast join or with hot keys salted.
"""

import re
import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
)

from wattline.functions.columns import ColumnOrName
from wattline.llm.reputation import beta_lower_bound, compute_posteriors
from wattline.operators.lookup import LookupTable

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Use ``parse_public_suffixes`` to load the full list.
PUBLIC_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "com.au",
        "net.au",
        "org.au",
        "co.nz",
        "co.za",
    ),
    *(
        "co.in",
        "co.jp",
        "co.kr",
        "com.ar",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "com.tw",
    ),
    *("blogspot.com", "github.io", "herokuapp.com", "netlify.app", "wordpress.com"),
)

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_IP_ADDRESS_PATTERN = r"^([0-9.]+|\[.*\])$"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class ReputationConfig:
    """Block a host if its rate of bad pages exceeds ``max_bad_rate`` at the given ``confidence``."""

    max_bad_rate: float = 0.3
    confidence: float = 0.95
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES


def parse_public_suffixes(text: str) -> list[str]:
    """Parse Public Suffix List rules, adding the Punycode form of internationalized ones."""

    def to_punycode(label: re.Match) -> str:
        return (
            label[0]
            if label[0].isascii()
            else f"xn--{label[0].encode('punycode').decode()}"
        )

    rules = re.findall(r"^(?!//)\S+", text, re.MULTILINE)
    return sorted({*rules, *(re.sub(r"[^.!]+", to_punycode, rule) for rule in rules)})


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing A-Z."""
    return translate(_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def is_symbol_spam(html: ColumnOrName, max_symbol_ratio: float = 0.1) -> Column:
    """Flag a symbol ratio above ``max_symbol_ratio``, as a cheap heuristic for unlabelled pages.

    Markup, whitespace, full stops and commas are ignored. Returns null for a page without text.
    """
    visible_text = regexp_replace(
        regexp_replace(html, _MARKUP_PATTERN, ""), r"[\s.,]+", ""
    )
    symbols = regexp_replace(visible_text, r"[\p{L}\p{M}\p{N}]+", "")
    return try_divide(length(symbols), length(visible_text)) > max_symbol_ratio


def compute_host_reputation(
    outcomes: DataFrame, config: ReputationConfig = ReputationConfig()
) -> DataFrame:
    """Compute reputation per ``host`` from ``url`` and a boolean ``is_bad`` (null if unlabelled).

    The columns are the host's ``suffix`` and registered ``domain``, the ``trials`` and ``bad``
    counts, the posterior mean ``bad_rate`` and its lower bound ``bad_rate_floor``. An IP address
    is treated as its own domain. Input rows are not deduplicated.
    """
    counts = outcomes.groupBy(url_host("url").alias("host")).agg(
        F.count("is_bad").alias("trials"), count_if("is_bad").alias("bad")
    )
    counts_with_domain = _with_domain(counts, config.public_suffixes)
    alpha, beta = col("alpha"), col("beta")
    return compute_posteriors(counts_with_domain, ["suffix", "domain", "host"]).select(
        *counts_with_domain.columns,
        (alpha / (alpha + beta)).alias("bad_rate"),
        beta_lower_bound(alpha, beta, config.confidence).alias("bad_rate_floor"),
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    config: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Return a ``verdict`` and its reasons for each row of ``pages`` (``page_id``, ``url``).

    The longest matching ``rule`` applies; ties prefer the longer host, then a block rule. If no
    rule matches, the host's reputation in ``outcomes`` is used, and an unlabelled host falls back
    to its domain's prior. A URL that is null or lacks ``://`` has an empty host and path.
    """
    unlabelled = pages.select("url", lit(None).cast("boolean").alias("is_bad"))
    hosts = compute_host_reputation(
        outcomes.select("url", "is_bad").union(unlabelled), config
    )
    reputations = LookupTable(
        hosts.select("host", "bad_rate", "bad_rate_floor"), ["host"]
    )
    parsed_urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    rule = _best_matching_rule(rules)
    reputation_verdict = when(
        col("bad_rate_floor") > config.max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    return reputations.join_to(parsed_urls).select(
        *parsed_urls.columns,
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_floor",
    )


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def precedence(rule: UrlRule) -> tuple[int, int, bool]:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def match_rule(rule: UrlRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        fields = lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias(
            "verdict"
        )
        return when(host_matches & col("path").startswith(rule.path), struct(*fields))

    no_rule = lit(None).cast("struct<name string, verdict string>")
    return coalesce(
        *map(match_rule, sorted(rules, key=precedence, reverse=True)), no_rule
    )


def _with_domain(hosts: DataFrame, public_suffixes: Sequence[str]) -> DataFrame:
    """Add the host's ``suffix`` and registered ``domain``, ignoring userinfo, port and trailing dot.

    The matching rule with the most labels applies. ``*.ck`` makes every name directly below ``ck``
    a suffix, and an exception such as ``!www.ck`` is a registered domain regardless of other rules.
    """
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?$", "")
    rules_by_kind = defaultdict(list)
    for rule in public_suffixes:
        rules_by_kind[
            rule.startswith("!"), rule.count(".") + 1, rule.startswith("*")
        ].append(rule)

    def last_labels(count: int) -> Column:
        return substring_index(hostname, ".", -count)

    def extract_suffix_and_domain(count: int) -> Column:
        return array(last_labels(count), last_labels(count + 1))

    def match_suffix_rules(
        is_exception: bool, num_labels: int, is_wildcard: bool
    ) -> Column:
        suffixes = [
            rule.lstrip("!*.")
            for rule in rules_by_kind[is_exception, num_labels, is_wildcard]
        ]
        is_match = last_labels(num_labels - 1 if is_wildcard else num_labels).isin(
            suffixes
        )
        return when(
            is_match,
            extract_suffix_and_domain(num_labels - 1 if is_exception else num_labels),
        )

    rule_matches = (
        match_suffix_rules(*kind) for kind in sorted(rules_by_kind, reverse=True)
    )
    ip_match = when(hostname.rlike(_IP_ADDRESS_PATTERN), array(lit(""), hostname))
    suffix_and_domain = coalesce(ip_match, *rule_matches, extract_suffix_and_domain(1))
    return hosts.withColumns(
        {"suffix": suffix_and_domain[0], "domain": suffix_and_domain[1]}
    )


def _url_part(url: ColumnOrName, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)
