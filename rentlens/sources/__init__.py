"""Table access, file readers and writers, and working-folder helpers."""

from rentlens.sources.tables import read_table
from rentlens.sources.storage import fresh_dir, work_root

__all__ = ["read_table", "fresh_dir", "work_root"]
