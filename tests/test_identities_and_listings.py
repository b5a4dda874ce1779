"""Channel identities, reuploads and listing changes against brute force.  All values are made up for the tests."""

import datetime as dt
import random
import re
from itertools import combinations

import pytest

from clipstats.operators import identities, listings, returning
from clipstats.operators.components import connected_components

VIDEOS = "video_id string, channel_id string, video_title string, published_at timestamp_ntz, metadata_last_updated_date date"


def test_identities_follow_chains_of_ids_and_titles(spark):
    rng = random.Random(7)
    pairs = [(f"UC{i}", f"Title {i}") for i in range(0, 40, 2)]
    pairs += [(f"UC{i + 2}", f"Title {i}") for i in range(0, 12, 2)]  # UC0 to UC12 are one channel, renamed again and again
    pairs += [("UC30", "title 32"), ("UC50", None), (None, "Title 0"), (None, "Title 20"), ("UC34", None), ("UC9", "UC9"), ("UC8é", "Title 38")]
    pairs += rng.choices(pairs, k=10)
    rng.shuffle(pairs)
    got = {r["channel_id"]: r for r in identities.channel_identities(spark.createDataFrame(pairs, "channel_id string, channel_title string")).collect()}
    group = {i: {i} for i, _ in pairs if i}
    for (a, one), (b, other) in combinations([p for p in pairs if None not in p], 2):
        if one == other and group[a] is not group[b]:
            merged = group[a] | group[b]
            group.update({i: merged for i in merged})
    assert set(got) == set(group)
    for i, row in got.items():
        titles = {t for c, t in pairs if c in group[i] and t}
        assert (row["identity_id"], row["channel_ids"], row["titles"]) == (min(group[i], key=str.encode), len(group[i]), len(titles))
    assert len(group["UC4"]) == 7
    assert identities.channel_identities(spark.createDataFrame([], "channel_id string, channel_title string")).isEmpty()


def test_components_of_a_long_chain(spark):
    links = [(f"n{i:03}", f"n{i + 1:03}") for i in range(200)]
    random.Random(1).shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a string, b string")).collect()
    assert len(got) == 201 and {r["component"] for r in got} == {"n000"}


def test_reuploads_equal_comparing_all(spark):
    rng = random.Random(3)
    base = ["How to repair an old wooden chair", "Ten quick soups for cold evenings", "ab", "abc", "", "Live", "日本語のとても長い動画のタイトル"]
    day, rows = dt.datetime(2026, 7, 1), []
    for n in range(160):
        title = rng.choice(base)
        if len(title) > 10 and rng.random() < 0.6:
            at = rng.randrange(len(title))
            title = title[:at] + rng.choice(["!", "", " 2", "  "]) + title[at:]
        title = rng.choice([title, title.upper(), f"  {title}\t"])
        rows.append((f"v{rng.randrange(10**6)}", rng.choice(["c1", "c1", "c2"]), title, day + dt.timedelta(hours=rng.randrange(80)), day.date()))
    rows += [(None, "c1", "Live", day, None), ("x1", None, "Live", day, None), ("x2", "c1", None, day, None), ("x3", "c1", "Live", None, None)]
    videos = spark.createDataFrame(rows, VIDEOS)

    def grams(title):
        text = re.sub(r"\s+", " ", title).strip().lower()
        return {text[i:i + 3] for i in range(len(text) - 2)} or ({text} - {""})

    wanted = {}
    whole = [(i, c, grams(t), at) for i, c, t, at, _ in rows if None not in (i, c, t, at)]
    for i, channel, own, at in whole:
        found = [(len(own & g) / len(own | g), when, j) for j, c, g, when in whole if c == channel and when < at and own & g]
        found = [f for f in found if f[0] >= 0.8]
        if found:
            most = max(found, key=lambda f: f[:2])[:2]
            wanted[i] = (min(j for s, when, j in found if (s, when) == most), channel, most[0], day.date())
    got = identities.reuploaded_videos(videos).collect()
    assert {r["video_id"]: tuple(r)[1:] for r in got} == wanted and len(got) == len(wanted) > 50
    assert {s for _, _, s, _ in wanted.values()} > {1.0}


def test_titles_are_shuffled_without_their_sequences(spark):
    videos = spark.createDataFrame([("v", "c", "Live", dt.datetime(2026, 7, 1), dt.date(2026, 7, 1))], VIDEOS)
    found, plans = [], [identities.reuploaded_videos(videos)._jdf.queryExecution().sparkPlan()]
    joined = 0
    while plans:
        plan = plans.pop()
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
        if "Join" in plan.nodeName():
            joined += 1
            found += [plan.children().apply(i).schema().simpleString() for i in range(2)]
    assert joined >= 4 and not [schema for schema in found if "array<" in schema]


def fewest_moves(old, new):
    """The least number of shared ids to take out, by trying all choices."""
    shared = [v for v in new if v in old]
    for left in range(len(shared), -1, -1):
        for kept in combinations(shared, left):
            if [v for v in old if v in kept] == list(kept):
                return len(shared) - left


def test_listing_moves_equal_trying_all(spark):
    rng = random.Random(5)
    dates = {1: 1, 2: 2, 3: 2, 4: 3, 5: 9}
    listed = {}
    for run in dates:
        for playlist in ("p", "q"):
            listed[run, playlist] = rng.sample("abcdefghij", rng.randint(3, 8))
    listed |= {(1, "r"): list("abcdef"), (4, "r"): list("fabcde"), (5, "r"): list("xyz"), (5, "s"): list("abc")}
    items = [(run, playlist, place, video) for (run, playlist), videos in listed.items() for place, video in enumerate([*videos, None, videos[0]], 1)]
    runs = spark.createDataFrame([(run, dt.date(2026, 8, day)) for run, day in dates.items()] * 2, "run_id long, run_date date")
    got = listings.listing_moves(spark.createDataFrame(items, "run_id long, playlist_id string, position int, video_id string"), runs).collect()
    wanted = set()
    for (run, playlist), new in listed.items():
        before = [(dates[r], r) for (r, p), old in listed.items() if p == playlist and dates[r] < dates[run] and set(old) & set(new)]
        if before:
            previous = max(before)[1]
            old = listed[previous, playlist]
            wanted.add((run, playlist, previous, len(set(new) - set(old)), len(set(old) - set(new)), fewest_moves(old, new)))
    assert set(map(tuple, got)) == wanted and len(got) == len(wanted)
    assert (4, "r", 1, 0, 0, 1) in wanted


@pytest.mark.parametrize("videos", [700, 60_000])
def test_returning_videos_from_summaries_added_in_parts(spark, scratch, videos):
    # Week 1 holds all but the last tenth, week 2 all but the first tenth, week 4 a single video.
    tenth = videos // 10
    monday = dt.date(2026, 6, 1)
    ids = spark.range(videos).selectExpr("'c' as channel_id", "cast(id as string) as video_id", "id")
    day = lambda number: f"date'{monday + dt.timedelta(days=number)}' as snapshot_date"
    first = ids.where(f"id < {videos - tenth}").selectExpr("channel_id", "video_id", day(3))
    second = ids.where(f"id >= {tenth}").selectExpr("channel_id", "video_id", day(7))
    last = ids.where("id = 0").selectExpr("channel_id", "video_id", day(27))
    odd = spark.sql("select 'c' as channel_id, null as video_id, date'2026-06-01' as snapshot_date union all select 'c', 'v', null "
                    "union all select 'c', 'v', date'2099-01-01' union all select null, 'v', date'2026-06-02'")
    for part in (second, first.union(odd), first.limit(50), last):
        returning.add_daily_summaries(part, f"{scratch}/days", "2026-08-30")
    got = {(r["channel_id"], r["week_start"]): tuple(r)[2:] for r in returning.returning_videos(returning.read_daily_summaries(spark, f"{scratch}/days")).collect()}
    whole, both = videos - tenth, videos - 2 * tenth
    wanted = {
        (None, monday): (1, 0, 1, 0), ("c", monday): (whole, 0, whole, 0),
        ("c", monday + dt.timedelta(days=7)): (whole, both, tenth, tenth), ("c", monday + dt.timedelta(days=21)): (1, 0, 1, 0),
    }
    assert set(got) == set(wanted)
    allowed = 0 if videos <= 1000 else 0.05 * videos
    for key, counts in wanted.items():
        assert all(abs(a - b) <= allowed for a, b in zip(got[key], counts)), key
