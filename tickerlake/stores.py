"""Create Arrow filesystems from the Spark session's Hadoop configuration."""

import os
import re
from collections.abc import Mapping

from pyarrow import fs

# Matches the Hadoop config keys for storage endpoints, mount points and credentials.
STORE_SETTINGS_PATTERN = (
    r"^(fs\.s3a\.(bucket\..+\.)?"
    r"(access\.key|secret\.key|session\.token|assumed\.role\.arn|endpoint|endpoint\.region)"
    r"|(fs\.gs|google\.cloud)\.auth\.service\.account\.json\.keyfile"
    r"|fs\.azure\.account\.key\..+"
    r"|fs\.viewfs\.mounttable\..+\.link\..+"
    r"|dfs\.(nameservices|(ha\.namenodes|namenode\.rpc-address|client\.failover\.proxy)\..+))$"
)
# Maps each Arrow S3 option to the suffix of its Hadoop config key.
_S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "role_arn": "assumed.role.arn",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


def resolve_viewfs_path(path: str, settings: Mapping[str, str]) -> str:
    """Resolve a `viewfs` path through the mount table; return other paths unchanged."""
    if not (uri := re.fullmatch(r"viewfs://([^/]*)(.*)", path, re.DOTALL)):
        return path
    link_key = f"fs.viewfs.mounttable.{uri[1] or 'default'}.link.{uri[2]}"
    for key, target in settings.items():
        if f"{link_key}/".startswith(f"{key}/"):
            return target.rstrip("/") + link_key[len(key) :]
    raise FileNotFoundError(f"{path} lies under none of the session's mount points")


def connect(
    scheme: str, host: str, settings: Mapping[str, str]
) -> tuple[fs.FileSystem, str]:
    """Connect to a store and return its Arrow filesystem and root path.

    Like Hadoop, Arrow falls back to the environment for any missing settings.
    """
    if scheme == "s3":
        options = {
            option: settings.get(f"fs.s3a.bucket.{host}.{key}")
            or settings.get(f"fs.s3a.{key}")
            for option, key in _S3_OPTIONS.items()
        }
        return (
            fs.S3FileSystem(
                **{name: value for name, value in options.items() if value}
            ),
            host,
        )
    if scheme == "gs":
        for prefix in ("google.cloud", "fs.gs"):
            if key_file := settings.get(f"{prefix}.auth.service.account.json.keyfile"):
                # Arrow has no key file option, but reads this standard environment variable.
                os.environ["GOOGLE_APPLICATION_CREDENTIALS"] = key_file
        return fs.GcsFileSystem(), host
    if scheme in ("abfs", "abfss"):
        container, _, account = host.partition("@")
        key = settings.get(f"fs.azure.account.key.{account}")
        return fs.AzureFileSystem(account.split(".")[0], account_key=key), container
    if scheme == "hdfs":
        namenode, _, port = host.partition(":")
        hdfs_conf = {
            key: value for key, value in settings.items() if key.startswith("dfs.")
        }
        return (
            fs.HadoopFileSystem(
                namenode or "default", int(port or 0), extra_conf=hdfs_conf
            ),
            "",
        )
    return fs.FileSystem.from_uri(f"{scheme}://{host}/")
