"""Warehouse maintenance: compaction and orphan directory detection."""

from daybook.warehouse.store import MAX_FOLDERS, Warehouse


def compact(
    warehouse: Warehouse, table_name: str, most_folders: int = MAX_FOLDERS
) -> int:
    """Run `Change.compact` on one table and commit it. Streaming jobs compact their tables automatically."""
    with warehouse.change() as change:
        return change.compact(table_name, most_folders)


def unused_folders(warehouse: Warehouse) -> list[str]:
    """List data directories that no table references, whether superseded or left uncommitted by a killed run.

    Nothing is deleted here, because an in-flight reader may still be using them and a running job may
    be about to commit one. Only remove those that are older than the longest job's runtime.
    """
    active_paths = {
        path for table in warehouse.tables() for path in warehouse.folders(table)
    }
    active_parents = {path.rpartition("/")[0] for path in active_paths}

    def find_orphans(directory: str) -> list[str]:
        entries = [
            f"{directory}/{entry}"
            for entry in warehouse.folder.names(directory)
            if not entry.startswith("_")
        ]
        orphans = []
        for entry in entries:
            path = warehouse.folder.path(entry)
            if path not in active_paths:
                orphans += find_orphans(entry) if path in active_parents else [path]
        return orphans

    table_dirs = [table.replace(".", "/") for table in warehouse.tables()]
    return [path for table_dir in table_dirs for path in find_orphans(table_dir)]
