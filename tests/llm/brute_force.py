"""Pure Python reference implementations that share no code with the operators under test."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
URL_RULES = {
    ("net", "/"): "block",
    ("example.net", "/en/"): "allow",
    ("example.com", "/de/"): "block",
    ("org", "/fr/"): "allow",
}


def lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def exact_duplicate_groups(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[lower(text)].append(doc_id)
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(text))
        for text, ids in groups.items()
        for doc_id in ids
    ]


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def near_duplicate_groups(docs):
    sets = {doc_id: shingle_set(text) for doc_id, text in docs}
    inverted_index = defaultdict(list)
    for doc_id, shingles in sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for ids, count in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(ids, 2):
            overlaps[pair] += count
    groups = {doc_id: {doc_id} for doc_id in sets}
    for (left, right), overlap in overlaps.items():
        is_similar = 100 * overlap >= 85 * (
            len(sets[left]) + len(sets[right]) - overlap
        )
        if is_similar and groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (n, len(sets[n]), min(group), n == min(group)) for n, group in groups.items()
    ]


def find_license_names(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    matches = [
        (pos, label)
        for name, label in LICENSE_NAMES.items()
        for pos, word in enumerate(words)
        if name.startswith(word)
        and words[pos : pos + len(name.split())] == name.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def match_url_rule(page_id, url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lower(host), slash + path
    matches = [
        (domain + prefix, verdict)
        for (domain, prefix), verdict in URL_RULES.items()
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        page_id,
        host,
        path,
        *max(matches, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def find_secrets(doc_id, text):
    text = text or ""
    assign_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [m for m in re.finditer(assign_regex, lower(text)) if len(m[2]) >= 6],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, matches) in enumerate(matches_by_kind.items())
        for match in matches
    )
    return (
        doc_id,
        *map(len, matches_by_kind.values()),
        sha256(",".join(span for *_, span in spans)),
    )
