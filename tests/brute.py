"""The ordered rules stated plainly over whole lists, for comparison."""

from __future__ import annotations

from itertools import accumulate


def _change(flags, kind, since):
    """The first frame at which 6 of the latest 10 frames from ``since`` on are of a kind, or None."""
    return next((i for i in range(since, len(flags)) if flags[max(since, i - 9):i + 1].count(kind) >= 6), None)


def segments(flags, first=0):
    """(start_ms, end_ms) of a frame sequence starting at frame ``first``, from a silent detector."""
    opened = _change(flags, True, 0)
    if opened is None:
        return []
    closed = _change(flags, False, opened + 1)
    end = len(flags) if closed is None else closed
    here = (30 * (first + max(0, opened - 9)), 30 * (first + end))
    return [here] + (segments(flags[end + 1:], first + end + 1) if closed is not None else [])


def resplit(levels, max_ms=15000, level=0, first=0):
    """(start_ms, end_ms, level) from one flag list per level, all over the same frames."""
    found = []
    for start, end in segments(levels[level], first):
        if end - start <= max_ms or level == 3:
            found.append((start, end, level))
        else:
            inner = [flags[start // 30 - first:end // 30 - first] for flags in levels]
            found += resplit(inner, max_ms, level + 1, start // 30)
    return found


def words(chars, step):
    """(word, start, end) from (character, time) pairs: what stands before each space, and after the last one."""
    spaces = [i for i, (ch, _) in enumerate(chars) if ch == " "]
    runs = [chars[a + 1:b] for a, b in zip([-1, *spaces], [*spaces, len(chars)])]
    # A run without characters starts where the word before it did.
    starts = list(accumulate(runs, lambda before, run: run[0][1] if run else before, initial=0.0))[1:]
    ends = [chars[i][1] for i in spaces]
    if runs[-1]:
        ends.append(runs[-1][-1][1] if len(runs[-1]) > 1 else runs[-1][0][1] + step)
    return [("".join(ch for ch, _ in run), start, end) for run, start, end in zip(runs, starts, ends)]


def pack(timed, max_words=14, max_len=15.0):
    """(text, start, end, n_words) of the clips into which (word, start, end) triples go."""
    if not timed:
        return []
    begin = timed[0][1]
    n = next((i for i, (_, start, _) in enumerate(timed) if i > max_words or start > begin + max_len), len(timed))
    text = " ".join(word for word, _, _ in timed[:n] if word)
    return [(text, begin, timed[n - 1][2], n), *pack(timed[n:], max_words, max_len)]
