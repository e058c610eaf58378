"""Connected groups against a plain search, on made-up links."""

import random

from rivulet.operators.graph import smallest_connected


def _plain(links):
    near, found = {}, {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    for first in sorted(near):
        todo = [] if first in found else [first]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = first
                todo += near[node]
    return found


def test_chains_hubs_loops_and_repeats(spark):
    rnd = random.Random(3)
    order = [f"c{i:03}" for i in range(150)]
    rnd.shuffle(order)
    links = list(zip(order, order[1:]))  # One long chain in no order of names.
    links += [("hub", f"h{i}") for i in range(200)] + [("z", "z"), ("é", "Z"), ("é", "Z"), ("Z", "\U0001F600")]
    links += [(f"r{rnd.randrange(90)}", f"r{rnd.randrange(90)}") for _ in range(60)]
    got = smallest_connected(spark.createDataFrame(links, "x string, y string"), "x", "y").collect()
    assert len(got) == len({r.node for r in got}) and {r.node: r.label for r in got} == _plain(links)


def test_no_links(spark):
    assert smallest_connected(spark.createDataFrame([], "x string, y string"), "x", "y").count() == 0
