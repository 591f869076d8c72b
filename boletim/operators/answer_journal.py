"""Answers of a paid model, kept in shared storage as each one arrives.

Spark keeps what a task returns only when the whole task ends. Each answer is
therefore written to a small file of its own at once, and looked up before the
question is asked. A task that runs again pays only for what was not answered.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyarrow import fs


class AnswerJournal:
    """Files under ``folder``, a path or URI that every executor reaches."""

    def __init__(self, folder: str):
        uri = folder if "://" in folder else folder.removeprefix("file:")
        self.files, self.root = fs.FileSystem.from_uri(uri)
        self.files.create_dir(self.root, recursive=True)

    def _path(self, request_id: str, prompt: str) -> str:
        return f"{self.root}/{hashlib.sha256(json.dumps([request_id, prompt]).encode()).hexdigest()}.json"

    def find(self, request_id: str, prompt: str) -> tuple[str, int] | None:
        """(answer, attempts it took), or None if there is no answer yet."""
        path = self._path(request_id, prompt)
        if self.files.get_file_info(path).type == fs.FileType.NotFound:
            return None
        with self.files.open_input_file(path) as file:
            return tuple(json.loads(file.read()))

    def keep(self, request_id: str, prompt: str, answer: str, attempts: int) -> None:
        """Write the answer under another name first, so that no half-written one is found."""
        path = self._path(request_id, prompt)
        fresh = f"{path}.{uuid.uuid4().hex}"
        with self.files.open_output_stream(fresh) as file:
            file.write(json.dumps([answer, attempts]).encode())
        self.files.move(fresh, path)
