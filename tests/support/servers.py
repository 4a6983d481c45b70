"""Transports that stand in for a server inside the tasks. None of them opens a connection."""

import json
import os
import sys
import time
import uuid
from pathlib import Path

from pyspark import TaskContext, cloudpickle

from gaugeline.sinks.transport import HttpResponse

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def accepting(url, body, headers, timeout):
    """Create everything under a new id, as a real server does."""
    return HttpResponse(201, text=json.dumps({"@iot.id": uuid.uuid4().hex}))


def make_status_transport(status, if_body_has=""):
    """Answer some requests with a status, or with nothing for None, and accept the others."""

    def post(url, body, headers, timeout):
        if if_body_has not in body:
            return accepting(url, body, headers, timeout)
        if status is None:
            raise TimeoutError
        return HttpResponse(status, text="no")

    return post


def make_timeout_transport(base_url):
    """Let every request to one server run into its timeout, and accept those to the others."""

    def post(url, body, headers, timeout):
        if not url.startswith(base_url):
            return accepting(url, body, headers, timeout)
        time.sleep(timeout)
        raise TimeoutError

    return post


def make_crash_once_transport(if_body_has):
    """Bring down the first attempt of the task that posts a certain request."""

    def post(url, body, headers, timeout):
        if if_body_has in body and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost")
        return accepting(url, body, headers, timeout)

    return post


class RecordingTransport:
    """Notes every request in files, so that a test can see what the tasks have sent."""

    def __init__(self, folder, transport=accepting):
        self.folder = Path(folder)
        self.folder.mkdir(parents=True, exist_ok=True)
        self.transport = transport

    def __call__(self, url, body, headers, timeout):
        note = {
            "at": time.monotonic_ns(),
            "url": url,
            "headers": headers,
            "timeout": timeout,
        }
        try:
            answer = self.transport(url, body, headers, timeout)
            note["answer"] = answer.text
            return answer
        finally:
            with open(self.folder / f"{os.getpid()}.jsonl", "a") as notes:
                notes.write(json.dumps({**note, "body": json.loads(body)}) + "\n")

    def requests(self, path=""):
        """The requests to URLs with this ending, in the order in which they were made."""
        lines = [
            line
            for file in self.folder.iterdir()
            for line in file.read_text().splitlines()
        ]
        notes = sorted(map(json.loads, lines), key=lambda note: note["at"])
        return [note for note in notes if note["url"].endswith(path)]

    def bodies(self, path=""):
        return [note["body"] for note in self.requests(path)]

    def results(self):
        """The values of the posted observations."""
        return [body["result"] for body in self.bodies("/Observations")]
