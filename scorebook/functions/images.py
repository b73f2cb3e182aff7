"""SQL expressions for encoding image files as data URIs for dashboards."""

# File extensions recognized as images.
IMAGE_EXTENSIONS = ("png", "jpg", "jpeg", "webp", "gif", "svg")


def get_extension(file_name: str) -> str:
    """Return the lowercase file extension, or an empty string if there is none."""
    return rf"lower(regexp_extract({file_name}, r'\.([^.]*)\z', 1))"


def stem(file_name: str) -> str:
    """Return the file name without its extension."""
    return rf"regexp_replace({file_name}, r'\.[^.]*\z', '')"


def media_type(file_name: str) -> str:
    """Infer the image's MIME type from its file extension."""
    extension = get_extension(file_name)
    return f"'image/' || CASE {extension} WHEN 'jpg' THEN 'jpeg' WHEN 'svg' THEN 'svg+xml' ELSE {extension} END"


def data_uri(mime_type: str, content: str) -> str:
    """Encode ``content`` as a ``data:`` URI, removing the line breaks that Spark's ``base64`` inserts."""
    return rf"concat('data:', {mime_type}, ';base64,', replace(base64({content}), '\r\n', ''))"
