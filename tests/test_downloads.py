"""Reading a downloads folder as it lies on disk."""

import hashlib

from corpusmill.sources.downloads import import_downloads


def test_every_recording_below_a_folder_is_found(spark, tmp_path):
    # Made-up files with names that are easily missed.
    files = {"a/x1__One.mp3": b"one", "a/_b/_x2__Two__more.mp3": b"", "_c d/é/.x3__100% #1?.mp3": b"three", "x4.mp3": b"4",
             "a/x5__Five.mp3.part": b"five", "a/x6__Six.MP3": b"six"}
    folder = tmp_path / "downloads"
    for name, data in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(data)
    (folder / "empty").mkdir()
    got = {r.source_id: tuple(r)[1:] for r in import_downloads(spark, str(folder), str(tmp_path / "table")).collect()}
    md5 = lambda data: (len(data), hashlib.md5(data).hexdigest())
    assert got == {"x1": ("One", "a", *md5(b"one")), "_x2": ("Two", "_b", *md5(b"")),
                   ".x3": ("100% #1?", "é", *md5(b"three")), "x4.mp3": (None, "downloads", *md5(b"4"))}
    assert {str(p.relative_to(folder)): p.read_bytes() for p in folder.rglob("*") if p.is_file()} == files
