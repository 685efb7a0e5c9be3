from hypothesis import given, settings, strategies as st

from pixelsieve.llm.suffix_runs import common_prefix, decode_run, encode_run, merge_runs

KEYS = st.lists(st.binary(max_size=6).map(lambda b: bytes(x % 3 for x in b)), max_size=20)


@given(KEYS)
def test_run_round_trip(keys):
    keys.sort()
    assert [k for k, _ in decode_run(encode_run(keys))] == keys


@settings(max_examples=300)
@given(st.lists(KEYS, max_size=6))
def test_merge_sorts_and_reports_shared_prefixes(lists):
    merged = list(merge_runs([encode_run(sorted(keys)) for keys in lists]))
    keys = [k for k, _, _ in merged]
    assert keys == sorted(k for part in lists for k in part)
    assert [n for _, _, n in merged][1:] == [common_prefix(a, b) for a, b in zip(keys, keys[1:])]
    for i, part in enumerate(lists):
        assert [k for k, run, _ in merged if run == i] == sorted(part)
