"""The conversation trie against one built turn by turn."""

from hashlib import sha256

import pytest

from tidewater.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, members int"


def turn_by_turn(conversations):
    """Nodes as (conv_id, depth): the other values, from a dict of lists of (role, text)."""
    members, children, found = {}, {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for path in sorted(members, key=len, reverse=True):
        below = children.get(path, [])
        leaves = sum(n for n, _ in below) or 1
        saved = sum(s for _, s in below) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        ends = sha256(",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path)).encode()).hexdigest()
        found[min(members[path]), len(path)] = (min(members[path[:-1]]) if path else None, len(members[path]), len(below), leaves, saved, ends)
        if path:
            children.setdefault(path[:-1], []).append((leaves, saved))
    return found


def built(turns, range_turns):
    trie = prefix_trie.build_trie(turns, range_turns)
    rows = trie.nodes.join(prefix_trie.ending_digests(trie.endings), ["conv_id", "depth"], "left").fillna(sha256(b"").hexdigest(), "ends_sha256")
    kept = rows.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256").collect()
    assert len({(r[0], r[1]) for r in kept}) == len(kept)
    return {(r[0], r[1]): tuple(r[2:]) for r in kept}


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats: one said by many, a very long one, one without turns, and many that share their beginning."""
    made = {0: [("user", "hello"), ("assistant", "")], 1: [], 2: [("user", "hello")], 3: [("", "hello")], 4: [("user", "🙂é")] * 60}
    made |= {c: [("user", "the common one"), ("assistant", "yes")] for c in range(100, 160)}
    made |= {c: [("user", f"topic {c % 3}"), ("assistant", f"reply {c % 7}"), ("user", f"more {c % 2}")][: c % 4] for c in range(200, 320)}
    return made


@pytest.mark.parametrize("range_turns", [prefix_trie.RANGE_TURNS, 40, 3])
def test_nodes_match_turn_by_turn(spark, conversations, range_turns):
    rows = [(c, t, role or None, text or None, "kept?", 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, "kept?", 1) for c in conversations if c % 2 or not conversations[c]] + [(None, 0, "user", "of no conversation", "kept?", 1)]
    assert built(spark.createDataFrame(rows, SCHEMA).repartition(5), range_turns) == turn_by_turn(conversations)


def test_repeated_rows_are_repeated_turns(spark):
    rows = [(1, 0, "user", "again", "kept?", 1)] * 2 + [(2, 0, "user", "again", "kept?", 1)]
    assert built(spark.createDataFrame(rows, SCHEMA), 10) == turn_by_turn({1: [("user", "again")] * 2, 2: [("user", "again")]})


def test_no_conversation_gives_no_node(spark):
    assert built(spark.createDataFrame([], SCHEMA), 10) == {}
