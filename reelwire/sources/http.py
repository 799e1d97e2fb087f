"""HTTP requests behind a replaceable transport."""

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

USER_AGENT = "reelwire/0.1 (news crawler)"
TIMEOUT_SECONDS = 15
MIN_ERROR_STATUS = 400

_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class Request:
    """A GET, or a POST if it has a body. ``context`` holds whatever else the transport needs."""

    url: str
    headers: Mapping[str, str] = field(
        default_factory=lambda: {"User-Agent": USER_AGENT}
    )
    timeout: float = TIMEOUT_SECONDS
    body: bytes | None = None
    wants_bytes: bool = False
    context: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class Response:
    """The body is decoded text, unless the request wants bytes."""

    status: int
    body: str | bytes | None


# A transport returns a response of any status, and raises if there was none. It runs in tasks.
Transport = Callable[[Request], Response]


def is_web_url(url: str) -> bool:
    return urllib.parse.urlsplit(url).scheme in ("http", "https")


def network_transport(request: Request) -> Response:
    """Send the request over the network. URLs come from pages, so only HTTP(S) is allowed."""
    if not is_web_url(request.url):
        raise ValueError(f"not an HTTP URL: {request.url}")
    url = urllib.parse.quote(request.url.strip(), safe=_URL_SAFE_CHARS)
    call = urllib.request.Request(url, request.body, dict(request.headers))
    try:
        answer = urllib.request.urlopen(call, timeout=request.timeout)
    except urllib.error.HTTPError as refusal:
        answer = refusal
    with answer:
        content = answer.read()
        charset = answer.headers.get_content_charset("utf-8")
    if request.wants_bytes:
        return Response(answer.status, content)
    try:
        return Response(answer.status, content.decode(charset, "replace"))
    except LookupError:
        return Response(answer.status, content.decode("utf-8", "replace"))
