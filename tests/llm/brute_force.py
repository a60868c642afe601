"""Pure-Python reference implementations to test the corpus operators against."""

import re
import string
from collections import Counter, defaultdict
from itertools import combinations

WHITESPACE = " \t\n\x0b\x0c\r"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def sliding_windows(items, length):
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def word_statistics(text):
    tokens = words(text)
    lines = (text or "").split("\n")
    trigrams = sliding_windows(tokens, 3)
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(count - 1 for line, count in Counter(lines).items() if words(line)),
        len(repeated),
        len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens),
    )


def remove_duplicate_lines(rows, min_chars=20, min_docs=3, keeper=min):
    """Return (doc_id, deduplicated text, line count, dropped line count) for each (doc_id, text)."""

    def normalize(line):
        return line.strip(WHITESPACE).translate(ASCII_LOWERCASE_TABLE)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= min_chars:
                doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: keeper(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_docs
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id is None or canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return results


def shingles(text, length):
    tokens = words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return set(sliding_windows(tokens, min(length, len(tokens)))) if tokens else set()


def smallest_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_groups(rows, length, threshold_pct=80):
    """Return (doc_id, shingle count, component ID, keep flag) for each (doc_id, text). IDs must be unique."""
    sets = {doc_id: shingles(text, length) for doc_id, text in rows}

    def is_similar(a, b):
        overlap = (
            len(a & b)
            if 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
            else 0
        )
        return overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)

    roots = smallest_reachable(
        sets,
        (
            pair
            for pair in combinations(sets, 2)
            if is_similar(sets[pair[0]], sets[pair[1]])
        ),
    )
    return [
        (doc_id, len(sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def repeated_words(rows, length):
    """Map each doc_id to the word positions covered by a ``length``-word window also found in an earlier document."""
    seen, repeated = set(), {}
    for doc_id, text in sorted(rows):
        windows = [" ".join(window) for window in sliding_windows(words(text), length)]
        starts = [start for start, window in enumerate(windows) if window in seen]
        repeated[doc_id] = {
            start + offset for start in starts for offset in range(length)
        }
        seen.update(windows)
    return repeated


def url_verdict(url, rules, default="allow"):
    """Return (host, path, matched rule, verdict) for a URL, given (verdict, host, path) rules."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.translate(ASCII_LOWERCASE_TABLE), slash + path
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, default))[2:]


def find_plaintext_secrets(text):
    """Return a (kind, start, end) span for each secret, ordered by start, then by kind in declaration order."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = (
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    )
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in detectors
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda span: span[1])


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]


def local_alignment_score(a, b, match_score=2, penalty=1):
    best_score, row = 0, [0] * (len(b) + 1)
    for left in a:
        prev_row, row = row, [0]
        for j, right in enumerate(b, 1):
            diagonal = prev_row[j - 1] + (match_score if left == right else -penalty)
            row.append(max(0, diagonal, prev_row[j] - penalty, row[-1] - penalty))
        best_score = max(best_score, *row)
    return best_score
