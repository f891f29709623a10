"""Edge-case rows for every input table. All data, including the corrupt files, is synthetic."""

import json
from datetime import timedelta

import pyarrow.parquet as pq

from tests.support import parse_utc
from threatsift.sources.tables import SCHEMAS

START_TIME = parse_utc("2024-03-10 06:30:00")
MD5 = "aB" * 16
SHA1 = "c1" * 20
SHA256 = "0f" * 32
CSV_HEADER = (
    "Sender ID,Date,Message,Sentiment,Compound_Sentiment,Channel Name,Affiliated Channel,"
    "URLs,IP_Addresses,Hashes"
)

_CAMPAIGN_TEXT = "ransomware " + " ".join(f"crew{n} crew{n}" for n in range(24))
_LONG_TEXT = " ".join(f"word{n % 150}" for n in range(3_000))

TEXTS = [
    None,
    "",
    " \n\t",
    "x",
    "The SHACK",
    "  hack with outer space\u00a0",
    'hack "quoted", back\\slash\\" and\r\nboth\nline\rends',
    "#hack",
    "ЛЯТИБА ΟΔΟΣ İstanbul e\u0301 x² 👍 zero\u200bwidth",
    "c++ LOADER",
    "hack!! not very BAD but isn't good?? GOOD good, :) :( ,,bad bad?!?! 'bad'",
    "ALL BAD HACK",
    "hack good never so good kind of bad at least fine least nice so this poor Kind Of",
    "hack it was never this really nice and kind of really poor, no bad EXTREMELY fine!!!!! ????",
    "hack slightly meh zero both οδος",
    f"breach {SHA256} {'d' * 33} {MD5} {SHA1} é{MD5} 𝐀{MD5} {MD5}_ {MD5.lower()}",
    "threat 2001:db8:0:0:0:0:0:1 192.0.2.1 192.0.2.256 192.0.2.01 2001:db8::1 1.2.3.4.5",
    "threat я192.0.2.7 𝐀192.0.2.8 ١٩٢.٠.٢.١ 0.0.0.0 192.0.2.1 192.0.2.1 abcde:1:2:3:4:5:6:7abcd",
    "exploit (https://a.example:8080/p?q=1), http://A.example./p#top",
    "exploit https://%41%zz http://... httpx www",
    "exploit https://" + "a1-b." * 4_000 + "example/x https://пример.example",
    "malware t.example/Odd_Beta @odd_beta @abcd bob@example.com links.example/joinchat/x",
    "malware @" + "n" * 40,
    "malware @odd_alpha @odd_gamma @odd_nobody @trailing_ @oddяз1",
    "the and of",
    *(
        f"{_CAMPAIGN_TEXT} {suffix}"
        for suffix in (
            "",
            "",
            "crew1",
            "crew2 crew3",
            "word1",
            "word2 word3 word4 word5 word6",
        )
    ),
    "crew1",
    "crew1 crew1 crew1",
    f"hack bad bad bad {_LONG_TEXT} https://late.example/end",
    f"hack {_LONG_TEXT} crew1",
]


def make_raw_message(
    channel_id=1, message_id=1, text="hack", minutes=0, fetched=0, **overrides
):
    """Build a raw_messages row, posted ``minutes`` minutes and fetched ``fetched`` hours after START_TIME."""
    return (
        dict(
            channel=f"channel_{channel_id}",
            channel_id=channel_id,
            channel_title=f"Channel {channel_id}",
            message_id=message_id,
            sender_id=7,
            ts=START_TIME + timedelta(minutes=minutes),
            text=text,
            fetched_at=START_TIME + timedelta(hours=fetched),
        )
        | overrides
    )


def record(row_id, message="hack", **overrides):
    """Build a stored_messages row."""
    return (
        dict(
            row_id=row_id,
            date_text="2024-03-10 02:30:00",
            message=message,
            compound=-0.6,
            channel_name="Odd",
        )
        | overrides
    )


def line(**overrides):
    """Build one line of a JSONL export, omitting any field set to ``...``."""
    fields = dict(
        channel="odd",
        channel_id=1,
        message_id=1,
        ts="2024-03-10T06:30:00Z",
        fetched_at="2024-06-01T00:00:00Z",
    )
    return json.dumps(
        {
            name: value
            for name, value in (fields | overrides).items()
            if value is not ...
        }
    )


def _raw_messages():
    titles = ["Odd Alpha", "ODD ALPHA", None, "", "𝐀 Odd"]
    senders = [None, 0, -5, 7]
    for n, text in enumerate(TEXTS):
        yield make_raw_message(
            1,
            n,
            text,
            30 * n,
            n // 3,
            channel="Odd_Alpha",
            channel_title=titles[n // 4 % 5],
            sender_id=senders[n % 4],
        )
        yield make_raw_message(2, n, text, 30.01 * n, 100, channel="odd_beta")
    yield from [make_raw_message(3, 1, "breach @odd_delta", channel="odd_gamma")] * 3
    yield make_raw_message(
        3, 2, "breach @odd_gone https://gone.example", channel="odd_renamed"
    )
    yield make_raw_message(3, 2, None, minutes=90, fetched=30, channel="odd_gamma")
    yield make_raw_message(
        4,
        1,
        "hack @odd_gamma",
        channel="odd_delta",
        ts=parse_utc("1969-12-31 23:59:59.5"),
    )
    # Exceed the crawl's message limit. Only the oldest and newest messages match a keyword.
    for n in range(1_002):
        yield make_raw_message(
            5,
            n,
            f"hack @odd_number{n}" if n in (0, 1, 2, 1_001) else "x",
            channel="odd_busy",
        )


def _stored_messages():
    yield from (
        record(-n, text, channel_name=["Odd", "ODD", None, "", " Odd"][n % 5])
        for n, text in enumerate(TEXTS, 1)
    )
    dates = [
        None,
        "2024-02-30 00:00:00",
        "2024-1-02 03:04:05",
        "2024-01-02 03:04:05\n",
        "2024-01-02 24:00:01",
    ]
    dates += [
        "2024-01-02 03:04:60",
        "0000-01-01 00:00:00",
        "٢٠٢٤-01-02 03:04:05",
        "2024-11-03 01:30:00",
    ]
    yield from (
        record(-100 - n, date_text=text, urls="https://undated.example")
        for n, text in enumerate(dates)
    )
    scores = [None, float("nan"), float("-inf"), -0.5, -0.2, -0.1999, 1.0, 1.5]
    yield from (
        record(-200 - n, compound=score, urls=f"https://score{n}.example")
        for n, score in enumerate(scores)
    )
    serialized_sentiments = [
        "{'neg': 1.0, 'neu': 0.0, 'pos': 0.0",
        "{'pos': 0.5, 'neu': 5e-1, 'neg': 0}",
        "{'neg': 1.0}",
        "nan",
    ]
    yield from (
        record(-300 - n, sentiment=text) for n, text in enumerate(serialized_sentiments)
    )
    yield record(
        -400,
        urls=",https://a.example/it's\\,, x,HTTP://b?c://d",
        ip_addresses="1.2.3.04,::1,1.2.3.4\n",
        hashes="ab",
    )
    yield record(-401, urls="", ip_addresses=",", hashes=f"{MD5},{SHA1},{SHA256},{MD5}")
    yield record(
        -402,
        ip_addresses=",".join(f"10.0.0.{n}" for n in range(200)),
        channel_name="Odd Lister",
    )


def _export_lines():
    lines = [
        "",
        "  ",
        "[]",
        "null",
        "{}",
        "plain",
        line()[:-1],
        line() + " x",
        line() + line(),
        f"[{line()}]",
    ]
    lines += [
        line() + "]",
        line().replace('"', "'"),
        line(views=float("nan")),
        f" {line()}\t",
    ]
    lines += [
        line(channel_id=value)
        for value in ("1", 1.0, 1e3, True, None, ..., 2**63, 2**63 - 1, [1])
    ]
    lines += [
        line(text=value)
        for value in (
            5,
            {"a": 1},
            False,
            None,
            "\ud83d?\ufffd\udc40",
            "\\ud83d 👍\ud83d",
        )
    ]
    timestamps = [
        "2024-03-10T06:30:00",
        "2024-02-30T00:00:00Z",
        "2024-03-10",
        "2024-03-10T06:30:00.25+05:30",
    ]
    timestamps += [
        "2024-03-10T06:30Z",
        "2024-03-10T06:30:00-0800",
        "20240310T063000Z",
        "2024-03-10T06:30:00Z\n",
        1710052200,
    ]
    lines += [line(ts=value, message_id=500 + n) for n, value in enumerate(timestamps)]
    lines += [
        line(message_id=2, fetched_at="2024-03-10T06:30:00Z"),
        line(sender_id="hidden"),
        line(extra={"a": [1]}),
    ]
    return [
        dict(line_id=-n, file_name="odd.jsonl", line=text)
        for n, text in enumerate(lines, 1)
    ]


def _batch_files():
    date = "2024-03-10 02:30:00"
    contents = [
        "",
        " \n\r\n",
        CSV_HEADER,
        f'{CSV_HEADER}\n1,{date},"cut in the mid',
        f'{CSV_HEADER}\n1,{date},"cut after a quote""',
        f"Date,Message\n{date},a\n{date},a,b\n",
        f"Date,Message\n{date},a,\n",
        f'\nMessage,Note,"Date"\r\n\r\n"two\r\n\nlines, ""bad""\\",x,{date}\r\n'
        f'  padded ,,{date}\r\nshort\r\n""\r\n',
        f'Date,Message,Channel Name\n{date},5" bad disk,None\n{date},"a"b,nan\n,,\n{date},"""",\n',
        "Compound_Sentiment,Date\n"
        + "".join(
            f"{v},{date}\n" for v in ("nan", "inf", "1e999", "1d", "-.5", "1e-2", "x")
        ),
        f'{CSV_HEADER}\n1,{date},"{_LONG_TEXT}"',
    ]
    return [
        dict(file_id=-n, file_name="odd/same name.csv", content=text)
        for n, text in enumerate(contents + contents[-2:], 1)
    ]


def _report_files():
    entry = {"Channel Name": "odd", "Message": 3, "Compound_Sentiment": -0.25}
    threats = [
        {"channel": None, "sentiment_score": score, "urls": ["a", "b"]}
        for score in (-1.0, -0.5, 1e-05, 0, None, 1)
    ]
    reports = [
        {"summary": {}},
        {
            "summary": {
                "total_messages": "12",
                "unique_channels": 1.5,
                "date_range": 3,
            },
            "top_threats": [],
        },
        {
            "summary": {"threat_levels": {"high": "-1", "low": True}},
            "top_threats": threats,
            "ioc_summary": [],
        },
        {
            "top_threats": None,
            "channel_statistics": [entry, {}, entry | {"Message": None}, {}, entry],
            "summary": {},
        },
        {
            "top_threats": {"a": [1]},
            "channel_statistics": "none",
            "summary": {"date_range": [{}], "total_messages": 2},
        },
        {
            "summary": "text",
            "total_messages": "x",
            "ioc_summary": {"total_urls": "007", "total_ips": " 1"},
        },
        {"summary": [{"total_messages": 1}], "total_messages": 5, "top_threats": [1]},
        {"total_messages": None, "ioc_summary": {"total_urls": 1}, "top_threats": []},
    ]
    contents = [json.dumps(report, indent=2) for report in reports]
    contents += [
        "",
        "[]",
        contents[1][:-1],
        contents[1] + "}",
        f"[{contents[0]}]",
        contents[3],
    ]
    return [
        dict(report_id=-n, saved_at=parse_utc("2025-02-01"), content=text)
        for n, text in enumerate(contents, 1)
    ]


def _crawl_log():
    links = [
        None,
        "",
        "@odd_beta\n",
        "\u00a0Odd_Beta",
        "@@odd_beta",
        "https://t.example/s/odd_busy",
        "odd_nobody",
    ]
    links += [
        "https://t.example/odd_beta/12",
        "https://t.example/@odd_beta",
        "(https://t.example/joinchat/Ab-1) x",
    ]
    links += [
        "t.example/odd_beta?joinchat",
        "https://T.example/odd_beta",
        "odd_",
        "12345",
        "https://t.example/joinchat/",
    ]
    for n, link in enumerate(links, 1):
        yield dict(
            entry_id=-n,
            logged_at=START_TIME,
            entry_kind="discovered",
            link=link,
            source_title=["A", "", None, "B"][n % 4],
        )
    yield dict(
        entry_id=-50,
        logged_at=START_TIME,
        entry_kind="processed",
        link="https://links.example/ODD_GAMMA",
        source_title="C",
    )
    yield dict(
        entry_id=-51, logged_at=START_TIME, entry_kind="Processed", link="odd_beta"
    )


def _lexicon():
    base_valences = dict(
        good=1.9,
        bad=-2.5,
        fine=0.8,
        nice=1.8,
        poor=-2.1,
        kind=2.4,
        meh=0.2,
        zero=0.0,
        both=1.0,
        οδος=-1.0,
    )
    yield from (
        dict(token=token, kind="base", valence=valence)
        for token, valence in base_valences.items()
    )
    yield dict(token="both", kind="booster", valence=0.293)


def _tables():
    """Return the edge-case rows by table name. Their ids are outside the sample data's range."""
    patterns = [
        f"[file:hashes.'MD5' = '{MD5}']",
        f"[FILE:hashes.'md5' = '{MD5.upper()}']",
        "[url:value = 'https://score0.example']",
        "odd",
    ]
    return dict(
        raw_messages=list(_raw_messages()),
        stored_messages=list(_stored_messages()),
        export_lines=_export_lines(),
        batch_files=_batch_files(),
        report_files=_report_files(),
        crawl_log=list(_crawl_log()),
        initial_links=[
            {"link": link}
            for link in (None, "@Odd_Alpha", "odd_alpha ", "odd_busy", "odd_unknown")
        ],
        known_indicators=[
            dict(pattern=p, indicator_id=f"indicator--{n}", valid_from=START_TIME)
            for n, p in enumerate(patterns)
        ],
        connectors=[
            dict(
                connector_id=-1,
                channels="\t@ODD_gamma\u00a0,,odd_gamma,@@odd_beta,odd_renamed,odd_delta",
                last_run=0,
            ),
            dict(
                connector_id=-2,
                channels="odd_alpha",
                confidence=0,
                last_run=int(START_TIME.timestamp()) + 1_800,
            ),
        ],
        watch_keywords=[{"keyword": None}, {"keyword": "HACK"}],
        lexicon=list(_lexicon()),
    )


def load_tables_with_edge_cases(sample_dir):
    """Load each table from a data directory and append its edge-case rows."""
    edge_cases = _tables()
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        + edge_cases.get(name, [])
        for name in SCHEMAS
    }
    lexicon_by_key = {(row["token"], row["kind"]): row for row in tables["lexicon"]}
    return tables | {"lexicon": list(lexicon_by_key.values())}
