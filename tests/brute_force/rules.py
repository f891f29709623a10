"""Pure-Python reference rules for parsing and scoring a single text, link, date or file."""

import csv
import io
import ipaddress
import json
import math
import re
import string
from collections import defaultdict
from datetime import UTC, datetime

HANDLE_PATTERN = r"[a-zA-Z]\w{3,30}[a-zA-Z\d]"
IPV4_PATTERN = r"\b(?:\d{1,3}\.){3}\d{1,3}\b"
IPV6_PATTERN = r"(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}"
PUNCTUATION_MARKS = [
    *".!?,;:-'\"",
    "!!",
    "!!!",
    "??",
    "???",
    "?!?",
    "!?!",
    "?!?!",
    "!?!?",
]
CSV_COLUMNS = {
    "Sender ID": "sender_id",
    "Date": "date_text",
    "Message": "message",
    "Sentiment": "sentiment",
    "Compound_Sentiment": "compound",
    "Channel Name": "channel_name",
    "Affiliated Channel": "affiliated_channel",
    "URLs": "urls",
    "IP_Addresses": "ip_addresses",
    "Hashes": "hashes",
}
MESSAGE_FIELDS = {
    "channel": str,
    "channel_id": int,
    "channel_title": str,
    "message_id": int,
    "sender_id": int,
    "ts": str,
    "text": str,
    "fetched_at": str,
}


def group(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def select_fields(row, *names):
    return {name: row[name] for name in names}


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    members = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted([members[a], members[b]], key=len)
        if smaller is not larger:
            larger |= smaller
            members.update(dict.fromkeys(smaller, larger))
    return members


def parse_stored_timestamp(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text or "", re.ASCII):
        return None
    try:
        return datetime.fromisoformat(text).replace(tzinfo=UTC)
    except ValueError:
        return None


def is_ip(value):
    try:
        return bool(re.fullmatch(IPV6_PATTERN, value) or ipaddress.IPv4Address(value))
    except ValueError:
        return False


def is_hash(value):
    return len(value) in (32, 40, 64) and set(value) <= set(string.hexdigits)


def extract_collection_iocs(text):
    text = text or ""
    return {
        "urls": re.findall(r"https?://(?:[-\w.]|%[\da-fA-F]{2})+", text),
        "ip_addresses": [
            *filter(is_ip, re.findall(IPV4_PATTERN, text)),
            *re.findall(IPV6_PATTERN, text),
        ],
        "hashes": sorted(filter(is_hash, re.findall(r"\w+", text)), key=len),
    }


def extract_analysis_iocs(text):
    text = text or ""
    return {
        "urls": re.findall(r"https?://[!$-_a-z]+", text),
        "ips": re.findall(IPV4_PATTERN, text),
        "hashes": list(filter(is_hash, re.findall(r"\w+", text))),
    }


def serialize_lists(lists, separator):
    return {name: separator.join(values) for name, values in lists.items()}


def unpacked(record):
    names = ("urls", "ip_addresses", "hashes")
    return {
        name: [entry for entry in (record[name] or "").split(",") if entry]
        for name in names
    }


def typed(iocs):
    return (
        [("url", value) for value in iocs["urls"]]
        + [
            ("ipv6" if ":" in value else "ipv4", value)
            for value in iocs["ip_addresses"]
        ]
        + [("hash", value) for value in iocs["hashes"]]
    )


def indicators(text):
    return [
        (kind, value.lower()) for kind, value in typed(extract_collection_iocs(text))
    ]


def infer_hash_algorithm(value):
    return {32: "MD5", 40: "SHA-1"}.get(len(value), "SHA-256")


def pattern(kind, value):
    object_paths = {
        "url": "url:value",
        "hash": f"file:hashes.'{infer_hash_algorithm(value)}'",
    }
    escaped = re.sub(r"([\\'])", r"\\\1", value)
    return f"[{object_paths.get(kind, kind + '-addr:value')} = '{escaped}']"


def clean_text(text):
    without_links = re.sub(r"(http|www)\S+", "", text or "")
    return "".join(re.findall(r"[\w\s]", without_links)).lower().strip()


def terms(text):
    return re.findall(r"\w\w+", clean_text(text))


def mentions(text):
    prefixes = ("@", r"t\.example/", r"links\.example/")
    return {
        name.lower()
        for p in prefixes
        for name in re.findall(f"{p}({HANDLE_PATTERN})", text or "")
    }


def extract_link_handle(link):
    link = (link or "").strip()
    is_url = link.startswith(("https://t.example/", "https://links.example/"))
    handle = link.rpartition("/")[2] if is_url else link.removeprefix("@")
    return handle.lower() if re.fullmatch(HANDLE_PATTERN, handle) else None


def has_score(compound):
    return compound is not None and not math.isnan(compound)


def classify_analysis_level(compound):
    return "High" if compound <= -0.5 else "Medium" if compound <= -0.2 else "Low"


def classify_collection_level(compound):
    if not has_score(compound):
        return None
    return "Low" if compound == -0.2 else classify_analysis_level(compound)


def count_levels(levels):
    levels = list(levels)
    return {level.lower(): levels.count(level) for level in ("High", "Medium", "Low")}


def tokens(text):
    def strip_punctuation(token):
        if token.isalnum():
            return token
        candidates = [
            word
            for m in PUNCTUATION_MARKS
            for word in (token.removeprefix(m), token.removesuffix(m))
        ]
        clean_words = [
            word
            for word in candidates
            if len(word) > 1 and not set(word) & set(string.punctuation)
        ]
        return clean_words[0] if clean_words else token

    return [
        strip_punctuation(token) for token in (text or "").split() if len(token) > 1
    ]


class Lexicon:
    def __init__(self, rows, security, idioms=()):
        self.idioms = {row["phrase"]: row["valence"] for row in idioms}
        rows_by_kind = group(rows, lambda row: row["kind"])
        base_rows = rows_by_kind["base"] + (
            rows_by_kind["security"] if security else []
        )
        self.base = {row["token"]: row["valence"] for row in base_rows}
        self.boosters = {
            row["token"]: row["valence"] for row in rows_by_kind["booster"]
        }
        self.negators = {row["token"] for row in rows_by_kind["negator"]}

    def valences(self, text, phrases=False):
        cased_tokens = tokens(text)
        words = [token.lower() for token in cased_tokens]
        but_index = words.index("but") if "but" in words else None
        for position, word in enumerate(words):
            if word in self.base and word not in self.boosters:
                valence = self._in_context(
                    cased_tokens,
                    words,
                    cased_tokens.index(cased_tokens[position]),
                    phrases,
                )
                if but_index not in (None, position):
                    valence *= 0.5 if position < but_index else 1.5
                yield position, cased_tokens[position], valence

    def idiom(self, cased_tokens, index):
        if index >= 3 and cased_tokens[index - 3].lower() not in self.base:
            for first, last in (
                (0, 2),
                (0, 1),
                (-1, 0),
                (-2, 0),
                (-2, -1),
                (-3, -1),
                (-3, -2),
            ):
                phrase = " ".join(cased_tokens[index + first : index + last + 1])
                if index + last < len(cased_tokens) and phrase in self.idioms:
                    return self.idioms[phrase]
        return None

    def _in_context(self, cased_tokens, words, index, phrases):
        def get_caps_boost(i):
            return (
                0.733
                if cased_tokens[i].isupper() and not all(map(str.isupper, cased_tokens))
                else 0
            )

        if phrases and words[index : index + 2] == ["kind", "of"]:
            return 0.0
        valence = self.base[words[index]]
        valence += get_caps_boost(index) if valence > 0 else -get_caps_boost(index)
        prev3, prev2, prev1 = ["", "", "", *cased_tokens[max(index - 3, 0) : index]][
            -3:
        ]
        for distance, decay in list(enumerate([1, 0.95, 0.9], 1))[:index]:
            word = words[index - distance]
            if word in self.base:
                continue
            if word in self.boosters:
                boost = (self.boosters[word] + get_caps_boost(index - distance)) * decay
                valence += boost if valence > 0 else -boost
            never_phrases = ("never so", "never this")
            if phrases and distance == 2 and f"{prev2} {prev1}" in never_phrases:
                valence *= 1.5
            elif (
                phrases
                and distance == 3
                and (f"{prev3} {prev2}" in never_phrases or prev1 in ("so", "this"))
            ):
                valence *= 1.25
            elif word in self.negators or "n't" in word:
                valence *= -0.74
            if (
                phrases
                and distance == 3
                and self.idiom(cased_tokens, index) is not None
            ):
                valence = self.idiom(cased_tokens, index)
            if (
                phrases
                and distance == 3
                and "kind of" in (f"{prev3} {prev2}", f"{prev2} {prev1}")
            ):
                valence -= 0.293
        follows_least = prev1.lower() == "least" and "least" not in self.base
        return (
            valence * -0.74
            if phrases and follows_least and prev2.lower() not in ("at", "very")
            else valence
        )

    def scores(self, text, phrases=False):
        token_count = len(tokens(text))
        if not token_count:
            return dict(neg=0.0, neu=0.0, pos=0.0, compound=0.0)
        values = [
            valence
            for _, _, valence in self.valences(text, phrases)
            if abs(valence) > 1e-9
        ]
        question_marks = text.count("?")
        emphasis = 0.292 * min(text.count("!"), 4)
        emphasis += (
            0.96
            if question_marks > 3
            else 0.18 * question_marks if question_marks > 1 else 0
        )
        total = sum(values)
        total = total + math.copysign(emphasis, total) if abs(total) > 1e-9 else 0.0
        pos = sum(value + 1 for value in values if value > 0)
        neg = sum(1 - value for value in values if value < 0)
        if abs(pos - neg) > 1e-9:
            pos, neg = (pos + emphasis, neg) if pos > neg else (pos, neg + emphasis)
        neu = token_count - len(values)
        denominator = pos + neg + neu
        compound = round(total / math.sqrt(total * total + 15), 4)
        return dict(
            neg=neg / denominator,
            neu=neu / denominator,
            pos=pos / denominator,
            compound=compound,
        )

    def compound(self, text):
        return self.scores(text)["compound"]


def parse_csv(content):
    """Return a CSV file's status, header and records. A sentinel line detects unclosed quotes."""
    if not content.strip():
        return "empty", [], []
    *rows, last_row = csv.reader(io.StringIO(content + "\n<end>", newline=""))
    if last_row != ["<end>"]:
        return "open_quote", [], []
    header, *records = [row for row in rows if row]
    if any(len(record) > len(header) for record in records):
        return "extra_fields", [], []
    return "ok", header, records


def parse_csv_records(content):
    _, header, records = parse_csv(content)
    for fields in records:
        raw_record = dict(zip(header, fields))
        record = {
            column: raw_record.get(name) or None for name, column in CSV_COLUMNS.items()
        }
        try:
            compound = float(record["compound"] or "")
        except ValueError:
            compound = math.nan
        yield record | {"compound": compound if math.isfinite(compound) else None}


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_line(line):
    """Parse a JSON export line and return its status and eight message fields."""
    null_record = dict.fromkeys(MESSAGE_FIELDS)
    document = parse_json_object(line)
    if document is None:
        return "not_json", null_record
    try:
        return "accepted", {
            name: _parse_field(name, document.get(name)) for name in MESSAGE_FIELDS
        }
    except ValueError:
        return "bad_field", null_record


def _parse_field(name, value):
    if value is None and name in ("channel_title", "sender_id", "text"):
        return None
    if (
        type(value) is not MESSAGE_FIELDS[name]
        or type(value) is int
        and not -(2**63) <= value < 2**63
    ):
        raise ValueError(name)
    if name in ("ts", "fetched_at"):
        timestamp = datetime.fromisoformat(value)
        if timestamp.tzinfo is None or "T" not in value:
            raise ValueError(name)
        return timestamp.astimezone(UTC)
    return value.encode(errors="ignore").decode() if isinstance(value, str) else value
