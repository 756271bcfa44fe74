"""Settings that let every reader, writer and checkpoint use ``s3a://`` paths."""

from __future__ import annotations

S3A_FILESYSTEM = "org.apache.hadoop.fs.s3a.S3AFileSystem"


def s3a_settings(access_key: str | None = None, secret_key: str | None = None,
                 endpoint: str | None = None) -> dict[str, str]:
    """Hadoop S3A settings for a session builder.

    Path-style access is switched on only for a local endpoint
    (``http://localhost...``), as S3 emulators require; real S3 endpoints use
    virtual-host style. Unset credentials are left to the provider chain.
    """
    conf = {"spark.hadoop.fs.s3a.impl": S3A_FILESYSTEM}
    if access_key:
        conf["spark.hadoop.fs.s3a.access.key"] = access_key
    if secret_key:
        conf["spark.hadoop.fs.s3a.secret.key"] = secret_key
    if endpoint:
        conf["spark.hadoop.fs.s3a.endpoint"] = endpoint
        conf["spark.hadoop.fs.s3a.path.style.access"] = \
            "true" if endpoint.startswith("http://localhost") else "false"
    return conf
