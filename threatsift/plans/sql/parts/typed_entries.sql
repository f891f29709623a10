-- The lists origins, addresses and digests as one list of kinds and values.
[{kind: 'url', value: entry} FOR entry IN origins]
    || [{kind: if(contains(entry, ':'), 'ipv6', 'ipv4'), value: entry} FOR entry IN addresses]
    || [{kind: 'hash', value: entry} FOR entry IN digests]
