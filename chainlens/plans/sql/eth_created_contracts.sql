SELECT address, bytecode, function_sighashes, is_erc20, is_erc721, block_number FROM eth_contracts
WHERE address IN (SELECT contract_address FROM eth_receipts WHERE contract_address IS NOT NULL)
