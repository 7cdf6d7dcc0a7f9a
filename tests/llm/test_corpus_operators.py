"""Operators that compare documents or pages with each other, against brute force. All rows are made up for the tests."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest

from flowsurge.llm import near_duplicates, page_text
from flowsurge.llm.near_duplicates import Similarity, part_signatures, similar_groups
from flowsurge.llm.page_text import extract_main_text, longest_rising
from flowsurge.llm.repeated_passages import remove_repeated_passages
from flowsurge.llm.url_rules import judge_urls, rule_table


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(4)


def families(rng, sizes, copies):
    """Groups of texts that differ from a common one in a few words."""
    rows = [(900, None), (901, ""), (902, " \t"), (903, "Two words"), (904, "two WORDS")]
    for f, size in enumerate(sizes):
        common = [f"w{rng.randint(0, 5000)}" for _ in range(size)]
        for i in range(copies):
            words = list(common)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 6])):
                words[rng.randrange(size)] = f"x{rng.randint(0, 20)}"
            rows.append((1000 * (f + 1) + i, " ".join(words)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("k", "percent"), [(3, 90), (5, 80)])
def test_groups_match_all_pairs(spark, k, percent):
    rows = families(random.Random(k), [8, 25, 90, 300], 30)
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()
    group = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {key: low if g == high else g for key, g in group.items()}
    found = similar_groups(documents(spark, rows), Similarity(k, percent)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {key: (len(sets[key]), group[key]) for key in sets}
    assert similar_groups(documents(spark, rows).limit(0)).count() == 0


def test_large_families_that_share_a_text_are_not_compared_pair_by_pair(spark, monkeypatch):
    rng = random.Random(11)
    common = [f"w{i}" for i in range(300)]
    rows = []
    for family in range(3):
        own = [f"f{family}x{i}" if i % 5 == family else word for i, word in enumerate(common)]
        for i in range(60):
            words = list(own)
            words[rng.randrange(300)] = f"e{rng.randint(0, 10**6)}"
            rows.append((1000 * family + i, " ".join(words)))
    open_pairs = []
    find = near_duplicates._open_pairs
    monkeypatch.setattr(near_duplicates, "_open_pairs", lambda *given: open_pairs.append(find(*given)) or open_pairs[-1])
    found = similar_groups(documents(spark, rows), Similarity(3, 90)).collect()
    assert all(r.component_id == r.doc_id // 1000 * 1000 for r in found) and len(found) == 180
    assert open_pairs[0].count() <= 180


def test_every_text_of_a_repeated_key_links(spark):
    rng = random.Random(9)
    base = [[f"w{rng.randint(0, 5000)}" for _ in range(80)] for _ in range(4)]
    near = [" ".join([*words[:-1], "end"]) for words in base]
    rows = [(50, " ".join(words)) for words in base] + [(10 + i, text) for i, text in enumerate(near)] + [(60, "quite another text of six words")]
    found = {(r.doc_id, r.component_id) for r in similar_groups(documents(spark, rows), Similarity(3, 90)).collect()}
    assert found == {(50, 10), (10, 10), (11, 10), (12, 10), (13, 10), (60, 60)}


@pytest.mark.parametrize("percent", [50, 67, 80, 90])
def test_similar_sets_always_share_a_signature(percent):
    """Random sets, made up for the test, that differ by as much as the similarity allows, or less."""
    rng, like, similar = np.random.default_rng(percent), Similarity(5, percent), 0
    for _ in range(400):
        one = np.unique(rng.integers(0, 1 << 64, rng.integers(1, 120), dtype=np.uint64))
        changed = rng.integers(0, like.most_differences(len(one)) + 1)
        gone = rng.integers(0, changed + 1)
        added = rng.integers(0, 1 << 64, changed - gone, dtype=np.uint64)
        other = np.unique(np.concatenate([rng.permutation(one)[gone:], added]))
        shared = len(np.intersect1d(one, other))
        if 100 * shared >= percent * (len(one) + len(other) - shared) > 0:
            similar += 1
            owner, signature = part_signatures([one, other], like)
            assert set(signature[owner == 0]) & set(signature[owner == 1])
    assert similar > 200


@pytest.mark.parametrize("most_in_bucket", [20_000, 5])
def test_repeated_passages_match_all_windows(spark, most_in_bucket):
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(120)]
    rows = [(1, None), (2, ""), (3, "a " * 130), (4, "a " * 70)]
    for i in range(40):
        start, end = rng.randint(0, 60), rng.randint(70, 120)
        words = [f"u{rng.random()}" for _ in range(rng.randint(0, 60))] + passage[start:end] + [f"v{rng.random()}" for _ in range(20)]
        rows.append((10 + i, rng.choice([" ", "\n\t"]).join(words)))
    first, words = {}, {key: (text or "").split() for key, text in rows}
    for key in sorted(words):
        for i in range(len(words[key]) - 49):
            first.setdefault(tuple(words[key][i : i + 50]), key)
    for row in remove_repeated_passages(documents(spark, rows), most_in_bucket=most_in_bucket).collect():
        own = words[row.doc_id]
        gone = {i + j for i in range(len(own) - 49) if first[tuple(own[i : i + 50])] < row.doc_id for j in range(50)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept_text == " ".join(w for i, w in enumerate(own) if i not in gone)


def test_longest_rule_judges_each_url(spark):
    rules = [("allow", "net/"), ("block", "a.net/x/"), ("allow", "a.net/x/y"), ("block", "net/x/"), ("block", "b.org"), (None, "c.org/")]
    hosts, paths = ["a.net", "www.A.net", "b.net", "net", "b.org", "sub.b.org", "c.org", "xnet", ""], ["", "/", "/x/", "/x/yz?q=/", "/x#/x/", "/é"]
    urls = [None, "no scheme", "http://", *(f"https://{h}{p}" for h in hosts for p in paths)] * 2
    pages = spark.createDataFrame([(i % 40, u, "rule") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = collections.Counter(map(tuple, judge_urls(pages, rule_table(spark, rules)).collect()))

    def judge(key, url):
        rest = url.partition("://")[2].partition("#")[0].partition("?")[0] if url and "://" in url else ""
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = []
        for verdict, rule in rules:
            name, slash, start = rule.partition("/")
            if verdict and f".{host}".endswith(f".{name}") and path.startswith(slash + start):
                fits.append((len(rule), len(name), rule, verdict))
        return (key, host, path, *(max(fits)[2:] if fits else (None, "allow")))

    assert found == collections.Counter(judge(i % 40, u) for i, u in enumerate(urls))


def test_main_text_leaves_out_what_surrounds_it(spark):
    def page(title, body, wrap="article"):
        return (
            f"<html><head><title>{title}</title><style>p{{}}</style></head><body><nav><ul><li>Home<li>News</ul></nav>"
            f"<div class='cookie-notice'>We use cookies</div><{wrap}><h1>{title}</h1>{body}</{wrap}>"
            "<section id=comments><p>First!</p></section><form>Mail <input></form><script>if (a<b) '</p>'</script><footer>&copy; us</footer></body></html>"
        )

    rows = [
        (1, "http://h.org/1", page("One", "<p>A &amp; <b>b</b>\n c<br>d<p>Second<!-- no --> part<aside>ad</aside>")),
        (2, "http://h.org/2", page("Two", "<ul><li>x<li>y</ul>")),
        (3, "http://plain.org/", page("Three", "<p>Only a container holds this text.</p>", wrap="div")),
        (4, "http://h.org/4", None),
        (5, None, ""),
        (6, "http://h.org/6", "<article><p>cut off &lt;here"),
    ]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {
        1: "One\n\nA & b c d\n\nSecond part",
        2: "Two\n\nx\n\ny",
        3: "Three\n\nOnly a container holds this text.",
        4: "",
        5: "",
        6: "cut off <here",
    }


def texts_of(spark, pages):
    rows = spark.createDataFrame([(i, url, page) for i, (url, page) in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in extract_main_text(rows).orderBy("page_id").collect()]


def test_wrappers_named_like_asides_keep_their_article(spark):
    article = "<article><h1>Title</h1><p>The whole story.</p><section id='related-work'><p>Earlier work.</p></section></article>"
    ends = "<div class='share-buttons'>Share</div><div id=comments><p>First!</p></div>"
    wrappers = ["form", "div class='content-sidebar-wrap'", "div class='has-sidebar x'", "div class=elementor-widget", "div class=sidebar", "div class=banner"]
    pages = [(f"http://h{i}.org/", f"<body><{w}>{article}{ends}</{w.split()[0]}></body>") for i, w in enumerate(wrappers)]
    plain = "<body><form><div><p>A page without an article element, in one form.</p></div></form><nav>Home</nav></body>"
    teaser = "<body><div><p>The page's own text, which is long.</p></div><aside><article>Read this too</article></aside></body>"
    found = texts_of(spark, [*pages, ("http://plain.org/", plain), ("http://teaser.org/", teaser)])
    assert found[:-2] == ["Title\n\nThe whole story.\n\nEarlier work."] * len(wrappers)
    assert found[-2:] == ["A page without an article element, in one form.", "The page's own text, which is long."]


def test_copies_of_an_article_are_no_template(spark):
    def page(text, at):
        return f"<body class=p{at}><div><p>All rights reserved</p><p>{text}</p></div></body>"

    stories = ["One story under many addresses."] * 6 + ["Another story.", "A third one.", "And a fourth."]
    pages = [(f"http://h.org/{i}", page(text, i)) for i, text in enumerate(stories)]
    assert texts_of(spark, pages) == stories


def test_one_listing_page_leaves_its_host_the_article(spark):
    def page(*stories, after=""):
        return f"<body><div>{''.join(f'<article><p>{story}</p></article>' for story in stories)}{after}</div></body>"

    stories = [f"Story {'x' * i} is told here at some length." for i in range(1, 6)]
    teasers = ["The first of two stories that this page lists.", "The second of two stories that this page lists."]
    assert texts_of(spark, [("http://h.org/", page(*teasers)), *(("http://h.org/a", page(s, after=f"<p>{len(s)} readers</p>")) for s in stories)]) == ["\n\n".join(teasers), *stories]


def test_only_texts_that_keep_their_place_are_the_template(spark):
    frame = ["About this site", "Chapter", "Notes", "All rights reserved"]
    pages, stories = [], []
    for i in range(8):
        story = [f"Line {i} {part} of a story with its own words" for part in "abc"]
        lines = [frame[0], story[0], frame[1], story[1], frame[2], story[2], frame[3]]
        lines.insert(i % 8, "Yes.")
        pages.append((f"http://h.org/{i}", f"<body><div>{''.join(f'<p>{line}</p>' for line in lines)}</div></body>"))
        stories.append("\n\n".join(line for line in lines if line not in frame))
    assert texts_of(spark, pages) == stories


def test_an_advert_in_all_articles_of_a_host_is_no_part_of_them(spark):
    def page(i, advert):
        return f"<body><nav>Home</nav><article><h1>Title {i}</h1><p>Story {i} begins.</p><p>{advert}</p><p>Story {i} ends.</p></article></body>"

    pages = [(f"http://h.org/{i}", page(i, "Buy now!")) for i in range(8)] + [(f"http://one.org/{i}", page(i, "Said once.")) for i in range(1)]
    pages += [(f"http://few.org/{i}", page(i, "As I wrote before.")) for i in range(3)]
    assert texts_of(spark, pages) == [
        *(f"Title {i}\n\nStory {i} begins.\n\nStory {i} ends." for i in range(8)),
        "Title 0\n\nStory 0 begins.\n\nSaid once.\n\nStory 0 ends.",
        *(f"Title {i}\n\nStory {i} begins.\n\nAs I wrote before.\n\nStory {i} ends." for i in range(3)),
    ]


def test_templates_too_many_to_broadcast_give_the_same_texts(spark, monkeypatch):
    pages = [(f"http://h{i % 3}.org/{i}", f"<body><div><p>Frame {i % 3}</p><p>Text {i} of its own</p></div></body>") for i in range(30)] + [(None, None)]
    expected = texts_of(spark, pages)
    monkeypatch.setattr(page_text, "broadcast_if_small", lambda table: table)
    assert texts_of(spark, pages) == expected == [f"Text {i} of its own" for i in range(30)] + [""]


def test_longest_rising_part():
    rng = random.Random(8)
    for _ in range(100):
        places = rng.sample(range(50), rng.randint(1, 9))
        best = [1] * len(places)
        for i, place in enumerate(places):
            best[i] += max((best[j] for j in range(i) if places[j] < place), default=0)
        found = [places[i] for i in longest_rising(places)]
        assert found == sorted(found) and len(found) == max(best)
