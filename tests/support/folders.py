"""Helpers for creating test directories and detecting file changes."""

from pathlib import Path


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def get_file_stats(folder: Path) -> dict[str, tuple[int, int]]:
    """Return each file's size and modification time, keyed by relative path."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {
        str(f.relative_to(folder)): (f.stat().st_size, f.stat().st_mtime_ns)
        for f in files
    }
