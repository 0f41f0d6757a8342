"""Test that file writes stay atomic across task failures and retries."""

import pytest

from pricetide.llm.storage import create_file, open_file


def test_failed_write_leaves_no_visible_file_and_retries_are_idempotent(tmp_path):
    path = f"file:{tmp_path}/100% é/part"
    with pytest.raises(RuntimeError, match="lost on purpose"), create_file(
        path
    ) as file:
        file.write(b"half")
        raise RuntimeError("lost on purpose")
    assert not [*tmp_path.glob("*/[!.]*")]
    for _ in range(2):
        with create_file(path) as file:
            file.write(b"whole")
    assert [*tmp_path.glob("*/[!.]*")] == [tmp_path / "100% é" / "part"]
    with open_file(path) as file:
        assert file.read() == b"whole"
