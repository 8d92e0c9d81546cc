"""Sample pages, records and minimal tagger models. All names, hosts and texts are fictional."""

import datetime as dt

from newsloom.schemas import TASKS

SITES = [
    ("blog.example", "blog"),
    ("paper.example", "newspaper"),
    ("bourse.example", "exchange"),
    ("wire.example", "wire"),
    ("other.example", None),
]

BLOG_PAGE = """
<h2 class="main-title"> Alpha </h2><span class="cat-links">Breaking News, Fund</span>
<time datetime="2019-08-05T06:30:00+07:00"></time>
<div class="entry-content"><p>blog.example&gt;&gt;Lead</p><p>One</p><p></p><p>Two</p></div>
<span class="tags-links"><a>ACME</a><a>ZED</a></span>
"""
NEWSPAPER_PAGE = """
<div class="section_6"><h1>Beta</h1></div>
<div class="col-sm-10 col-xs-5"><span>Home</span><span>Finance</span></div>
<div class="event_date"> 5 สิงหาคม 2562 </div>
<div class="text-read"><p></p><p>Lead</p><p>One</p><p>ไม่พลาดข่าวสำคัญ x</p><p> <p>Two</p></div>
"""
NOTICE_PAGE = """
<div class="row col-md-offset-3 col-md-7">
  <div class="row"><div>วันที่/เวลา หลักทรัพย์</div><div>05 ส.ค. 2562 17:30:00</div></div>
  <div class="row"><div>หัวข้อข่าว</div><div>Draft</div></div>
  <div class="row"><div>หัวข้อข่าว</div><div>Gamma</div></div>
  <div class="row"><div>แหล่งข่าว</div><div> Bourse</div></div>
</div>
<div class="col-md-offset-3 col-md-7"><pre>ACME rose</pre></div>
"""
WIRE_PAGE = """
<div id="main-story"><h2>Delta</h2></div>
<div id="story-body"><p>ข่าวหุ้น Example Wire -- จันทร์ที่ 5 สิงหาคม 2562 17:30 น.</p>
<p>ดูรูปทั้งหมด</p><div>Before<p>One</p>After</div><p>Two</p></div>
"""

TODAY_URL = "https://bourse.example/set/todaynews.do?period=all&language=th&country=TH"

# Taggers that label every uppercase word as an organisation and nothing else as an entity.
LANGUAGE_TABLES = {
    "lexicon_lines": [(0, "ACME", dt.date(2020, 1, 1))],
    "tagger_vocab": [(task, "UNKNOWN_TOKEN", 1, [0.0]) for task in TASKS],
    "tagger_models": [
        (task, ["NOUN"] if task == "pos" else ["O\n", "B\n"]) for task in TASKS
    ],
    "tagger_weights": [(task, 0, None, 2, int(task == "org"), 5) for task in TASKS],
}


def march_timestamp(day_and_time: str) -> dt.datetime:
    """Return a March 2020 timestamp from a day and local time such as "02 09:30"."""
    return dt.datetime.fromisoformat(f"2020-03-{day_and_time}+07:00")


def march_date(day: int) -> dt.date:
    return dt.date(2020, 3, day)


def make_capture(
    capture_id, url, html, fetched_at="02 09:00", kind="article", status=200
) -> tuple:
    return (
        capture_id,
        url.split("/")[2],
        url,
        kind,
        march_timestamp(fetched_at),
        status,
        html,
    )


def make_notice(
    capture_id, notice_id, fetched_at="02 09:05", html=NOTICE_PAGE, status=200
) -> tuple:
    return make_capture(
        capture_id,
        f"https://bourse.example/{notice_id}",
        html,
        fetched_at,
        status=status,
    )


def make_notice_listing(capture_id, notice_ids, fetched_at="02 09:00") -> tuple:
    rows = "".join(
        f"<tr><td><a href='/{notice_id}'>รายละเอียด</a>" for notice_id in notice_ids
    )
    return make_capture(
        capture_id, TODAY_URL, f"<table>{rows}</table>", fetched_at, "listing"
    )


def make_article(article_id, url, day, body, stored="09 12:00", **fields) -> dict:
    return {
        **{
            "article_id": article_id,
            "url": url,
            "run_date": march_date(day),
            "body": body,
        },
        **{"stored_at": march_timestamp(stored), "site": "paper.example", **fields},
    }
